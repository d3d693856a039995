-- Reference result of branch_cost_per_customer, in DuckDB SQL over the raw tables.
SELECT g.country, g.num_customers, g.total_deposits,
       coalesce(b.total_operating_cost, 0) AS total_operating_cost,
       coalesce(b.total_operating_cost, 0) / g.num_customers AS cost_per_customer,
       CASE WHEN g.total_deposits = 0 THEN NULL
            ELSE coalesce(b.total_operating_cost, 0) / g.total_deposits * 100 END AS cost_per_100_deposits
FROM (SELECT country, count(*) AS num_customers, sum(deposits) AS total_deposits FROM pos GROUP BY country) g
LEFT JOIN bcost b ON b.country = g.country
