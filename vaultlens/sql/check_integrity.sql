-- Reference result of check_integrity, in DuckDB SQL over the raw tables.
SELECT 'customers' AS table_name, 'primary_key' AS rule, 'customer_id' AS column_name, count(*) - count(DISTINCT customer_id) AS violations FROM customers
UNION ALL SELECT 'customers', 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM customers
UNION ALL SELECT 'customers', 'not_null', 'country', count(*) FILTER (WHERE country IS NULL) FROM customers
UNION ALL SELECT 'customers', 'not_null', 'segment', count(*) FILTER (WHERE segment IS NULL) FROM customers
UNION ALL SELECT 'customers', 'not_null', 'join_date', count(*) FILTER (WHERE join_date IS NULL) FROM customers
UNION ALL SELECT 'accounts' AS table_name, 'primary_key' AS rule, 'account_id' AS column_name, count(*) - count(DISTINCT account_id) AS violations FROM accounts
UNION ALL SELECT 'accounts', 'not_null', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM accounts
UNION ALL SELECT 'accounts', 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM accounts
UNION ALL SELECT 'accounts', 'not_null', 'account_type', count(*) FILTER (WHERE account_type IS NULL) FROM accounts
UNION ALL SELECT 'accounts', 'not_null', 'balance', count(*) FILTER (WHERE balance IS NULL) FROM accounts
UNION ALL SELECT 'accounts', 'not_null', 'interest_rate', count(*) FILTER (WHERE interest_rate IS NULL) FROM accounts
UNION ALL SELECT 'loans' AS table_name, 'primary_key' AS rule, 'loan_id' AS column_name, count(*) - count(DISTINCT loan_id) AS violations FROM loans
UNION ALL SELECT 'loans', 'not_null', 'loan_id', count(*) FILTER (WHERE loan_id IS NULL) FROM loans
UNION ALL SELECT 'loans', 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM loans
UNION ALL SELECT 'loans', 'not_null', 'sector', count(*) FILTER (WHERE sector IS NULL) FROM loans
UNION ALL SELECT 'loans', 'not_null', 'loan_amount', count(*) FILTER (WHERE loan_amount IS NULL) FROM loans
UNION ALL SELECT 'loans', 'not_null', 'interest_rate', count(*) FILTER (WHERE interest_rate IS NULL) FROM loans
UNION ALL SELECT 'loans', 'not_null', 'default_flag', count(*) FILTER (WHERE default_flag IS NULL) FROM loans
UNION ALL SELECT 'bank_transactions' AS table_name, 'primary_key' AS rule, 'transaction_id' AS column_name, count(*) - count(DISTINCT transaction_id) AS violations FROM bank_transactions
UNION ALL SELECT 'bank_transactions', 'not_null', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM bank_transactions
UNION ALL SELECT 'bank_transactions', 'not_null', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM bank_transactions
UNION ALL SELECT 'bank_transactions', 'not_null', 'transaction_date', count(*) FILTER (WHERE transaction_date IS NULL) FROM bank_transactions
UNION ALL SELECT 'bank_transactions', 'not_null', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM bank_transactions
UNION ALL SELECT 'bank_transactions', 'not_null', 'transaction_type', count(*) FILTER (WHERE transaction_type IS NULL) FROM bank_transactions
UNION ALL SELECT 'bank_transactions', 'not_null', 'recorded_at', count(*) FILTER (WHERE recorded_at IS NULL) FROM bank_transactions
UNION ALL SELECT 'branches' AS table_name, 'primary_key' AS rule, 'branch_id' AS column_name, count(*) - count(DISTINCT branch_id) AS violations FROM branches
UNION ALL SELECT 'branches', 'not_null', 'branch_id', count(*) FILTER (WHERE branch_id IS NULL) FROM branches
UNION ALL SELECT 'branches', 'not_null', 'country', count(*) FILTER (WHERE country IS NULL) FROM branches
UNION ALL SELECT 'branches', 'not_null', 'operating_cost', count(*) FILTER (WHERE operating_cost IS NULL) FROM branches
UNION ALL SELECT 'financial_statements' AS table_name, 'primary_key' AS rule, 'month' AS column_name, count(*) - count(DISTINCT month) AS violations FROM financial_statements
UNION ALL SELECT 'financial_statements', 'not_null', 'month', count(*) FILTER (WHERE month IS NULL) FROM financial_statements
UNION ALL SELECT 'financial_statements', 'not_null', 'interest_income', count(*) FILTER (WHERE interest_income IS NULL) FROM financial_statements
UNION ALL SELECT 'financial_statements', 'not_null', 'interest_expense', count(*) FILTER (WHERE interest_expense IS NULL) FROM financial_statements
UNION ALL SELECT 'financial_statements', 'not_null', 'fee_income', count(*) FILTER (WHERE fee_income IS NULL) FROM financial_statements
UNION ALL SELECT 'financial_statements', 'not_null', 'operating_cost', count(*) FILTER (WHERE operating_cost IS NULL) FROM financial_statements
UNION ALL SELECT 'financial_statements', 'not_null', 'net_profit', count(*) FILTER (WHERE net_profit IS NULL) FROM financial_statements
UNION ALL SELECT 'accounts', 'foreign_key', 'customer_id', count(*) FROM accounts WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'loans', 'foreign_key', 'customer_id', count(*) FROM loans WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'bank_transactions', 'foreign_key', 'account_id', count(*) FROM bank_transactions WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
