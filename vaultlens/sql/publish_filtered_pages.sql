-- Figures for every choice of country and segment.
, countries AS (SELECT DISTINCT country AS c FROM cust WHERE country IS NOT NULL),
choice AS (SELECT * FROM (SELECT c FROM countries UNION ALL SELECT 'all') CROSS JOIN (VALUES ('all'), ('retail'), ('corporate')) s(s))
SELECT c AS country_choice, s AS segment_choice, count(customer_id) AS num_customers,
       coalesce(sum(num_accounts), 0) AS num_accounts, coalesce(sum(num_loans), 0) AS num_loans,
       coalesce(sum(deposits), 0) AS total_deposits, sum(deposits) / nullif(sum(n_dep_bal), 0) AS avg_deposit,
       coalesce(sum(loan_total), 0) AS total_loans, sum(loan_total) / nullif(sum(n_loan_amt), 0) AS avg_loan,
       coalesce(sum(defaulted_loans), 0) AS defaulted_loans,
       coalesce(100.0 * sum(defaulted_loans) / nullif(sum(num_loans), 0), 0) AS default_rate,
       (SELECT coalesce(sum(operating_cost), 0) FROM branches b
        WHERE b.country = c OR (c = 'all' AND b.country IN (SELECT c FROM countries))) AS total_operating_cost
FROM choice LEFT JOIN pos ON (c = 'all' OR country = c) AND (s = 'all' OR segment = s)
GROUP BY c, s
