-- Reference result of trailing_totals, in DuckDB SQL over the raw tables.
SELECT interest_income, interest_expense, fee_income, operating_cost, net_profit FROM tt
