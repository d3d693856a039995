-- Reference result of customer_positions, in DuckDB SQL over the raw tables.
SELECT customer_id, country, segment, num_accounts, num_deposit_accounts, deposits,
       num_loans, loan_total, defaulted_loans
FROM pos
