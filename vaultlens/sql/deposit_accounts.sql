-- Reference result of deposit_accounts, in DuckDB SQL over the raw tables.
SELECT account_id, customer_id, lower(trim(account_type)) AS account_type, balance, interest_rate
FROM acct WHERE is_dep
