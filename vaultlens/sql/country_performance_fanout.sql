-- Reference result of country_performance_fanout, in DuckDB SQL over the raw tables.
SELECT g.country, num_customers, num_accounts, num_loans, total_deposits, total_loans, defaulted_loans,
       CASE WHEN num_loans = 0 THEN 0.0 ELSE defaulted_loans::DOUBLE / num_loans * 100 END AS default_rate,
       defaulted_loans::DOUBLE / (CASE WHEN total_loans = 0 THEN 1 ELSE total_loans END) * 100 AS defaults_per_100_lent,
       coalesce(b.total_operating_cost, 0) AS total_operating_cost
FROM (SELECT country, count(DISTINCT customer_id) AS num_customers, count(DISTINCT account_id) AS num_accounts,
       count(loan_id) AS num_loans, coalesce(sum(CASE WHEN is_dep THEN balance END), 0) AS total_deposits,
       coalesce(sum(loan_amount), 0) AS total_loans, count(*) FILTER (WHERE default_flag = 1) AS defaulted_loans,
       avg(CASE WHEN is_dep THEN balance END) AS avg_deposit, avg(loan_amount) AS avg_loan
FROM fan GROUP BY country) g LEFT JOIN bcost b ON b.country = g.country
ORDER BY total_deposits DESC, g.country NULLS FIRST
