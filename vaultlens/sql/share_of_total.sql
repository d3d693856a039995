-- Reference result of share_of_total, in DuckDB SQL over the raw tables.
SELECT country, total_operating_cost,
       CASE WHEN sum(total_operating_cost) OVER () = 0 THEN NULL
            ELSE total_operating_cost / sum(total_operating_cost) OVER () * 100 END AS share_pct
FROM bcost
