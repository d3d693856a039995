-- Reference result of balance_sheet, in DuckDB SQL over the raw tables.
SELECT total_deposits, total_loans, total_assets, equity FROM sheet
