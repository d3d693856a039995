-- Reference result of net_interest_margin, in DuckDB SQL over the raw tables.
SELECT round_even((CASE WHEN coalesce(total_assets,0) = 0 THEN 0.0 ELSE coalesce(interest_income - interest_expense,0)::DOUBLE / (total_assets) * 100 END) * 100, 0) / 100 AS nim FROM sheet, tt
