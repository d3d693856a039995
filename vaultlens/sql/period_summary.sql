-- Reference result of period_summary, in DuckDB SQL over the raw tables.
SELECT coalesce(sum(total_income), 0) AS total_income, coalesce(sum(operating_cost), 0) AS operating_cost,
       coalesce(sum(net_profit), 0) AS net_profit, avg(cir) AS avg_cir FROM mp
