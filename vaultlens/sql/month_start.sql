-- Reference result of month_start, in DuckDB SQL over the raw tables.
SELECT DISTINCT month, CAST(month || '-01' AS DATE) AS month_start FROM financial_statements
