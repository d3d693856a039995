-- Reference result of return_on_assets, in DuckDB SQL over the raw tables.
SELECT round_even((CASE WHEN coalesce(total_assets,0) = 0 THEN 0.0 ELSE coalesce(net_profit,0)::DOUBLE / (total_assets) * 100 END) * 100, 0) / 100 AS roa FROM sheet, tt
