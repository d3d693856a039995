-- Figures of each branch through its customers; those without a listed branch form a row of their own.
, home AS (
    SELECT p.*, b.branch_id FROM pos p
    LEFT JOIN (SELECT DISTINCT customer_id, branch_id FROM customer_branches) h USING (customer_id)
    LEFT JOIN branches b ON b.branch_id = h.branch_id
),
sums AS (
    SELECT branch_id, count(*) AS num_customers, sum(num_accounts) AS num_accounts, sum(num_loans) AS num_loans,
           sum(deposits) AS total_deposits, sum(loan_total) AS total_loans, sum(defaulted_loans) AS defaulted_loans
    FROM home GROUP BY branch_id
)
SELECT branch_id, b.country, coalesce(num_customers, 0) AS num_customers, coalesce(num_accounts, 0) AS num_accounts,
       coalesce(num_loans, 0) AS num_loans, coalesce(total_deposits, 0) AS total_deposits, coalesce(total_loans, 0) AS total_loans,
       coalesce(defaulted_loans, 0) AS defaulted_loans,
       CASE WHEN coalesce(num_loans, 0) = 0 THEN 0 ELSE 100.0 * defaulted_loans / num_loans END AS default_rate,
       b.operating_cost, CASE WHEN num_customers > 0 THEN b.operating_cost / num_customers END AS cost_per_customer
FROM branches b FULL JOIN sums USING (branch_id)
