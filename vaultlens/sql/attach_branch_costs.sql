-- Reference result of attach_branch_costs, in DuckDB SQL over the raw tables.
SELECT c.country, coalesce(b.total_operating_cost, 0) AS total_operating_cost
FROM (SELECT DISTINCT country FROM cust) c LEFT JOIN bcost b ON b.country = c.country
