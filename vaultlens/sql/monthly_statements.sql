-- Reference result of monthly_statements, in DuckDB SQL over the raw tables.
SELECT month, month_start, interest_income, interest_expense, fee_income, operating_cost, net_profit
FROM mp ORDER BY month
