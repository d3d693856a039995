-- Reference result of financial_summary, in DuckDB SQL over the raw tables.
SELECT total_assets, total_deposits, total_loans, interest_income, interest_expense, fee_income,
       operating_cost, net_profit FROM sheet, tt
