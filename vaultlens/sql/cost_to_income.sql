-- Reference result of cost_to_income, in DuckDB SQL over the raw tables.
SELECT round_even((CASE WHEN coalesce(interest_income + fee_income,0) = 0 THEN 0.0 ELSE coalesce(operating_cost,0)::DOUBLE / (interest_income + fee_income) * 100 END) * 100, 0) / 100 AS cir FROM tt
