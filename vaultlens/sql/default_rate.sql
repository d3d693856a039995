-- Reference result of default_rate, in DuckDB SQL over the raw tables.
SELECT round_even((CASE WHEN coalesce(loan_count,0) = 0 THEN 0.0 ELSE coalesce(defaulted_count,0)::DOUBLE / (loan_count) * 100 END) * 100, 0) / 100 AS rate_by_count, rv AS rate_by_value FROM book, rk
