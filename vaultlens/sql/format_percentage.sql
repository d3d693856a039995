-- Reference result of format_percentage, in DuckDB SQL over the raw tables.
SELECT DISTINCT loan_id, interest_rate, printf('%.2f%%', round_even(coalesce(interest_rate * 100, 0) * 100, 0) / 100) AS formatted FROM loans
