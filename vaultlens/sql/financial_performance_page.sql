-- Reference result of financial_performance_page, in DuckDB SQL over the raw tables.
SELECT month, month_start, interest_income, interest_expense, fee_income, operating_cost, net_profit,
       total_income, cir,
       CASE WHEN cir IS NULL THEN NULL WHEN cir < 60 THEN 'satisfactory' ELSE 'improvable' END AS efficiency_status,
       net_profit > 0 AS is_profitable
FROM mp ORDER BY month
