-- Reference result of filter_period, in DuckDB SQL over the raw tables.
SELECT month, interest_income, interest_expense, fee_income, operating_cost, net_profit FROM stmt
