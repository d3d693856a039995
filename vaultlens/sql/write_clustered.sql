-- Reference result of write_clustered, in DuckDB SQL over the raw tables.
SELECT 'customers' AS table_name, count(*) AS rows_written FROM customers
UNION ALL SELECT 'accounts', count(*) FROM accounts
UNION ALL SELECT 'loans', count(*) FROM loans
UNION ALL SELECT 'bank_transactions', count(*) FROM bank_transactions
UNION ALL SELECT 'branches', count(*) FROM branches
UNION ALL SELECT 'financial_statements', count(*) FROM financial_statements
