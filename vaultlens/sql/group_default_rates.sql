-- Reference result of group_default_rates, in DuckDB SQL over the raw tables.
SELECT country, num_loans, defaulted_loans, total_loans,
       CASE WHEN num_loans = 0 THEN 0.0 ELSE defaulted_loans::DOUBLE / num_loans * 100 END AS default_rate,
       defaulted_loans::DOUBLE / (CASE WHEN total_loans = 0 THEN 1 ELSE total_loans END) * 100 AS defaults_per_100_lent
FROM (SELECT country, sum(num_loans) AS num_loans, sum(defaulted_loans) AS defaulted_loans, sum(loan_total) AS total_loans
      FROM pos GROUP BY country) g
