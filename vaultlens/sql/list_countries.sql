-- Reference result of list_countries, in DuckDB SQL over the raw tables.
SELECT DISTINCT country FROM cust WHERE country IS NOT NULL ORDER BY country
