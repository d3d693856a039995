-- Ratios per statement month over the twelve months up to it, on the average of their assets.
, months AS (
    SELECT s.*,
           (SELECT coalesce(sum(balance), 0) FROM acct WHERE is_dep)
           - coalesce((SELECT sum(x.amount) FROM txn x JOIN acct a USING (account_id)
                       WHERE is_dep AND balance IS NOT NULL AND strftime(transaction_date, '%Y-%m') > s.month), 0) AS deposits,
           (SELECT coalesce(sum(loan_amount), 0)
            FROM loan LEFT JOIN (SELECT DISTINCT * FROM loan_originations) o USING (loan_id)
            WHERE o.origination_date IS NULL OR strftime(o.origination_date, '%Y-%m') <= s.month) AS loans
    FROM stmt s
),
sums AS (
    SELECT month, deposits, loans, deposits + loans AS total_assets, count(*) OVER w AS months_covered, avg(deposits + loans) OVER w AS avg_assets,
           sum(interest_income) OVER w AS income, sum(interest_expense) OVER w AS expense, sum(fee_income) OVER w AS fees,
           sum(operating_cost) OVER w AS cost, sum(net_profit) OVER w AS profit
    FROM months WINDOW w AS (ORDER BY month ROWS 11 PRECEDING)
)
SELECT month, deposits, loans, total_assets, months_covered, avg_assets,
       coalesce(100 * (income - expense) / nullif(avg_assets, 0), 0) AS nim, coalesce(100 * profit / nullif(avg_assets, 0), 0) AS roa,
       coalesce(100 * profit / nullif(0.15 * avg_assets, 0), 0) AS roe, coalesce(100 * cost / nullif(income + fees, 0), 0) AS cir
FROM sums
