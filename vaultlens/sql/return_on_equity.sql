-- Reference result of return_on_equity, in DuckDB SQL over the raw tables.
SELECT round_even((CASE WHEN coalesce(equity,0) = 0 THEN 0.0 ELSE coalesce(net_profit,0)::DOUBLE / (equity) * 100 END) * 100, 0) / 100 AS roe FROM sheet, tt
