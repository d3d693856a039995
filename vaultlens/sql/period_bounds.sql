-- Reference result of period_bounds, in DuckDB SQL over the raw tables.
SELECT min(month) AS min_month, max(month) AS max_month FROM financial_statements
