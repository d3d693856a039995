-- Reference result of customer_cohorts, in DuckDB SQL over the raw tables.
SELECT year(c.join_date) AS join_year,
       count(*) AS num_customers,
       sum(p.num_accounts) AS num_accounts,
       sum(p.deposits) AS total_deposits,
       sum(p.num_loans) AS num_loans,
       sum(p.loan_total) AS total_loans,
       sum(p.defaulted_loans) AS defaulted_loans,
       CASE WHEN sum(p.num_loans) = 0 THEN 0.0 ELSE sum(p.defaulted_loans)::DOUBLE / sum(p.num_loans) * 100 END AS default_rate
FROM pos p JOIN cust c USING (customer_id)
GROUP BY 1
ORDER BY 1 NULLS FIRST
