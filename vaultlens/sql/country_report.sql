-- Reference result of country_report, in DuckDB SQL over the raw tables.
SELECT country, num_customers, num_accounts, total_deposits, total_loans, default_rate, total_operating_cost,
       CASE WHEN coalesce(total_deposits, 0) >= 1e9 THEN printf('$%.2fB', round_even(coalesce(total_deposits,0) / 1e9 * 100, 0) / 100)
     WHEN coalesce(total_deposits, 0) >= 1e6 THEN printf('$%.2fM', round_even(coalesce(total_deposits,0) / 1e6 * 100, 0) / 100)
     WHEN coalesce(total_deposits, 0) >= 1e3 THEN printf('$%.2fK', round_even(coalesce(total_deposits,0) / 1e3 * 100, 0) / 100)
     ELSE printf('$%.2f', round_even(coalesce(total_deposits,0) * 100, 0) / 100) END AS formatted_deposits,
       CASE WHEN coalesce(total_loans, 0) >= 1e9 THEN printf('$%.2fB', round_even(coalesce(total_loans,0) / 1e9 * 100, 0) / 100)
     WHEN coalesce(total_loans, 0) >= 1e6 THEN printf('$%.2fM', round_even(coalesce(total_loans,0) / 1e6 * 100, 0) / 100)
     WHEN coalesce(total_loans, 0) >= 1e3 THEN printf('$%.2fK', round_even(coalesce(total_loans,0) / 1e3 * 100, 0) / 100)
     ELSE printf('$%.2f', round_even(coalesce(total_loans,0) * 100, 0) / 100) END AS formatted_loans,
       printf('%.2f%%', round_even(coalesce(default_rate, 0) * 100, 0) / 100) AS formatted_default_rate,
       CASE WHEN coalesce(total_operating_cost, 0) >= 1e9 THEN printf('$%.2fB', round_even(coalesce(total_operating_cost,0) / 1e9 * 100, 0) / 100)
     WHEN coalesce(total_operating_cost, 0) >= 1e6 THEN printf('$%.2fM', round_even(coalesce(total_operating_cost,0) / 1e6 * 100, 0) / 100)
     WHEN coalesce(total_operating_cost, 0) >= 1e3 THEN printf('$%.2fK', round_even(coalesce(total_operating_cost,0) / 1e3 * 100, 0) / 100)
     ELSE printf('$%.2f', round_even(coalesce(total_operating_cost,0) * 100, 0) / 100) END AS formatted_operating_cost
FROM (SELECT g.country, num_customers, num_accounts, num_loans, total_deposits, total_loans, defaulted_loans,
       CASE WHEN num_loans = 0 THEN 0.0 ELSE defaulted_loans::DOUBLE / num_loans * 100 END AS default_rate,
       defaulted_loans::DOUBLE / (CASE WHEN total_loans = 0 THEN 1 ELSE total_loans END) * 100 AS defaults_per_100_lent,
       coalesce(b.total_operating_cost, 0) AS total_operating_cost
FROM (SELECT country, count(*) AS num_customers, sum(num_accounts) AS num_accounts, sum(num_loans) AS num_loans,
       sum(deposits) AS total_deposits, sum(loan_total) AS total_loans, sum(defaulted_loans) AS defaulted_loans,
       sum(deposits) / nullif(sum(n_dep_bal), 0) AS avg_deposit, sum(loan_total) / nullif(sum(n_loan_amt), 0) AS avg_loan
FROM pos GROUP BY country) g LEFT JOIN bcost b ON b.country = g.country
ORDER BY total_deposits DESC, g.country NULLS FIRST) r
ORDER BY total_deposits DESC, country NULLS FIRST
