-- Canonical, deduplicated views of the raw bank tables and the shared base aggregates.
-- DuckDB SQL; every reference query below starts from these common table expressions.
WITH
cust AS (
    SELECT DISTINCT
        customer_id,
        CASE lower(regexp_replace(nfc_normalize(trim(country)), '\s+', ' ', 'g'))
            WHEN 'brasil' THEN 'Brasil'
            WHEN 'argentina' THEN 'Argentina'
            WHEN 'chile' THEN 'Chile'
            WHEN 'colômbia' THEN 'Colômbia'
            WHEN 'méxico' THEN 'México'
            WHEN 'peru' THEN 'Peru'
            ELSE trim(country)
        END AS country,
        lower(trim(segment)) AS segment,
        join_date
    FROM customers
),
loan AS (
    SELECT DISTINCT
        loan_id,
        customer_id,
        CASE lower(regexp_replace(trim(sector), '\s+', ' ', 'g'))
            WHEN 'technology' THEN 'Technology'
            WHEN 'manufacturing' THEN 'Manufacturing'
            WHEN 'retail' THEN 'Retail'
            WHEN 'real estate' THEN 'Real Estate'
            WHEN 'healthcare' THEN 'Healthcare'
            WHEN 'energy' THEN 'Energy'
            WHEN 'financial services' THEN 'Financial Services'
            WHEN 'agriculture' THEN 'Agriculture'
            ELSE trim(sector)
        END AS sector,
        loan_amount,
        interest_rate,
        default_flag
    FROM loans
),
acct AS (
    SELECT *, coalesce(lower(trim(account_type)) IN ('checking', 'savings'), false) AS is_dep
    FROM accounts
),
stmt AS (SELECT DISTINCT * FROM financial_statements),
txn AS (SELECT DISTINCT * FROM bank_transactions),
ap AS (
    SELECT customer_id,
           count(*) AS num_accounts,
           count(*) FILTER (WHERE is_dep) AS num_deposit_accounts,
           coalesce(sum(CASE WHEN is_dep THEN balance END), 0) AS deposits,
           count(CASE WHEN is_dep THEN balance END) AS n_dep_bal
    FROM acct GROUP BY customer_id
),
lp AS (
    SELECT customer_id,
           count(*) AS num_loans,
           coalesce(sum(loan_amount), 0) AS loan_total,
           count(loan_amount) AS n_loan_amt,
           count(*) FILTER (WHERE default_flag = 1) AS defaulted_loans
    FROM loan GROUP BY customer_id
),
pos AS (
    SELECT c.customer_id, c.country, c.segment,
           coalesce(ap.num_accounts, 0) AS num_accounts,
           coalesce(ap.num_deposit_accounts, 0) AS num_deposit_accounts,
           coalesce(ap.deposits, 0) AS deposits,
           coalesce(ap.n_dep_bal, 0) AS n_dep_bal,
           coalesce(lp.num_loans, 0) AS num_loans,
           coalesce(lp.loan_total, 0) AS loan_total,
           coalesce(lp.n_loan_amt, 0) AS n_loan_amt,
           coalesce(lp.defaulted_loans, 0) AS defaulted_loans
    FROM cust c LEFT JOIN ap USING (customer_id) LEFT JOIN lp USING (customer_id)
),
fan AS (
    SELECT c.customer_id, c.country, c.segment, a.account_id, a.balance, a.is_dep,
           l.loan_id, l.loan_amount, l.default_flag
    FROM cust c LEFT JOIN acct a USING (customer_id) LEFT JOIN loan l USING (customer_id)
),
bcost AS (SELECT country, sum(operating_cost) AS total_operating_cost FROM branches GROUP BY country),
dep AS (SELECT coalesce(sum(CASE WHEN is_dep THEN balance END), 0) AS total_deposits FROM acct),
book AS (
    SELECT coalesce(sum(loan_amount), 0) AS total_loans,
           coalesce(sum(CASE WHEN default_flag = 1 THEN loan_amount END), 0) AS defaulted_amount,
           count(*) AS loan_count,
           count(*) FILTER (WHERE default_flag = 1) AS defaulted_count
    FROM loan
),
trail AS (SELECT * FROM stmt ORDER BY month DESC LIMIT 12),
tt AS (
    SELECT coalesce(sum(interest_income), 0) AS interest_income,
           coalesce(sum(interest_expense), 0) AS interest_expense,
           coalesce(sum(fee_income), 0) AS fee_income,
           coalesce(sum(operating_cost), 0) AS operating_cost,
           coalesce(sum(net_profit), 0) AS net_profit
    FROM trail
),
sheet AS (
    SELECT total_deposits, total_loans, total_deposits + total_loans AS total_assets,
           (total_deposits + total_loans) * 0.15 AS equity
    FROM dep, book
),
sec AS (
    SELECT sector,
           count(*) AS loan_count,
           coalesce(sum(loan_amount), 0) AS total_exposure,
           coalesce(sum(CASE WHEN default_flag = 1 THEN loan_amount END), 0) AS defaulted_exposure,
           count(*) FILTER (WHERE default_flag = 1) AS defaulted_count
    FROM loan GROUP BY sector
),
secx AS (
    SELECT *,
           defaulted_count::DOUBLE / loan_count * 100 AS default_rate,
           CASE WHEN sum(total_exposure) OVER () = 0 THEN NULL
                ELSE total_exposure / sum(total_exposure) OVER () * 100 END AS exposure_pct
    FROM sec
),
conc AS (
    SELECT CASE WHEN count(*) = 0 THEN NULL ELSE coalesce(sum(exposure_pct * exposure_pct), 0) END AS hhi,
           CASE WHEN count(*) = 0 THEN 10.0
                ELSE coalesce(sum(exposure_pct * exposure_pct), 0) / 10000 * 10 END AS concentration_score
    FROM secx
),
rk AS (
    SELECT round_even(CASE WHEN total_loans = 0 THEN 0 ELSE defaulted_amount / total_loans * 100 END * 100, 0) / 100 AS npl,
           round_even(CASE WHEN total_deposits = 0 THEN 0 ELSE total_loans / total_deposits * 100 END * 100, 0) / 100 AS ldr,
           round_even(CASE WHEN total_loans > 0 THEN defaulted_amount / total_loans * 100 ELSE 0 END * 100, 0) / 100 AS rv,
           concentration_score
    FROM dep, book, conc
),
idx AS (
    SELECT *,
           round_even(least(npl_score + ldr_score + default_score + concentration_score, 100) * 100, 0) / 100 AS risk_index
    FROM (
        SELECT npl, ldr, rv,
               least(npl * 10, 40) AS npl_score,
               least(greatest(80 - ldr, ldr - 100, 0) * 0.5, 20) AS ldr_score,
               least(rv * 3, 30) AS default_score,
               concentration_score
        FROM rk
    )
),
mp AS (
    SELECT month,
           CAST(month || '-01' AS DATE) AS month_start,
           interest_income, interest_expense, fee_income, operating_cost, net_profit,
           interest_income + fee_income AS total_income,
           CASE WHEN interest_income + fee_income = 0 THEN NULL
                ELSE operating_cost / (interest_income + fee_income) * 100 END AS cir
    FROM stmt
)
