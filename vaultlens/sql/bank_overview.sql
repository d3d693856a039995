-- Reference result of bank_overview, in DuckDB SQL over the raw tables.
SELECT total_assets, total_deposits, net_profit,
       round_even((CASE WHEN coalesce(total_assets,0) = 0 THEN 0.0 ELSE coalesce(net_profit,0)::DOUBLE / (total_assets) * 100 END) * 100, 0) / 100 AS roa,
       round_even((CASE WHEN coalesce(equity,0) = 0 THEN 0.0 ELSE coalesce(net_profit,0)::DOUBLE / (equity) * 100 END) * 100, 0) / 100 AS roe,
       round_even((CASE WHEN coalesce(total_assets,0) = 0 THEN 0.0 ELSE coalesce(interest_income - interest_expense,0)::DOUBLE / (total_assets) * 100 END) * 100, 0) / 100 AS nim,
       round_even((CASE WHEN coalesce(interest_income + fee_income,0) = 0 THEN 0.0 ELSE coalesce(operating_cost,0)::DOUBLE / (interest_income + fee_income) * 100 END) * 100, 0) / 100 AS cir,
       risk_index,
       CASE WHEN risk_index < 30 THEN 'low' WHEN risk_index < 60 THEN 'medium' ELSE 'high' END AS risk_level,
       100 - risk_index AS health_score,
       CASE WHEN 100 - risk_index >= 70 THEN 'excellent' WHEN 100 - risk_index >= 50 THEN 'good'
            ELSE 'needs_attention' END AS health_status,
       CASE WHEN round_even((CASE WHEN coalesce(interest_income + fee_income,0) = 0 THEN 0.0 ELSE coalesce(operating_cost,0)::DOUBLE / (interest_income + fee_income) * 100 END) * 100, 0) / 100 < 60 THEN 'satisfactory'
            ELSE 'improvable' END AS efficiency_status
FROM sheet, tt, idx
