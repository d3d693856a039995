-- Reference result of segment_performance, in DuckDB SQL over the raw tables.
SELECT segment, num_customers, num_accounts, num_loans, total_deposits, avg_deposit, total_loans, avg_loan,
       defaulted_loans,
       CASE WHEN num_loans = 0 THEN 0.0 ELSE defaulted_loans::DOUBLE / num_loans * 100 END AS default_rate,
       defaulted_loans::DOUBLE / (CASE WHEN total_loans = 0 THEN 1 ELSE total_loans END) * 100 AS defaults_per_100_lent
FROM (SELECT segment, count(*) AS num_customers, sum(num_accounts) AS num_accounts, sum(num_loans) AS num_loans,
       sum(deposits) AS total_deposits, sum(loan_total) AS total_loans, sum(defaulted_loans) AS defaulted_loans,
       sum(deposits) / nullif(sum(n_dep_bal), 0) AS avg_deposit, sum(loan_total) / nullif(sum(n_loan_amt), 0) AS avg_loan
FROM pos GROUP BY segment) g
