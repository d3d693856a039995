-- Reference result of load_tables, in DuckDB SQL over the raw tables.
SELECT 'customers' AS table_name, count(*) AS row_count, CAST(NULL AS DOUBLE) AS money_total FROM customers
UNION ALL SELECT 'accounts', count(*), sum(balance) FROM accounts
UNION ALL SELECT 'loans', count(*), sum(loan_amount) FROM loans
UNION ALL SELECT 'bank_transactions', count(*), sum(amount) FROM bank_transactions
UNION ALL SELECT 'branches', count(*), sum(operating_cost) FROM branches
UNION ALL SELECT 'financial_statements', count(*), sum(net_profit) FROM financial_statements
