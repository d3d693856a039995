-- Reference result of ingest_bank_tables, in DuckDB SQL over the raw tables.
, in_c AS (SELECT DISTINCT * FROM customers),
ok_c AS (
    SELECT customer_id FROM in_c
    WHERE customer_id IS NOT NULL AND country IS NOT NULL AND segment IS NOT NULL AND join_date IS NOT NULL
),
in_a AS (SELECT DISTINCT * FROM accounts),
ok_a AS (
    SELECT account_id FROM in_a
    WHERE account_id IS NOT NULL AND customer_id IS NOT NULL AND account_type IS NOT NULL
      AND balance IS NOT NULL AND interest_rate IS NOT NULL
      AND customer_id IN (SELECT customer_id FROM ok_c)
),
in_l AS (SELECT DISTINCT * FROM loans),
ok_l AS (
    SELECT loan_id FROM in_l
    WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL AND sector IS NOT NULL AND loan_amount IS NOT NULL
      AND interest_rate IS NOT NULL AND default_flag IS NOT NULL
      AND customer_id IN (SELECT customer_id FROM ok_c)
),
in_t AS (SELECT DISTINCT * FROM bank_transactions),
ok_t AS (
    SELECT transaction_id FROM in_t
    WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND transaction_date IS NOT NULL
      AND amount IS NOT NULL AND transaction_type IS NOT NULL
      AND account_id IN (SELECT account_id FROM ok_a)
),
in_b AS (SELECT DISTINCT * FROM branches),
ok_b AS (SELECT branch_id FROM in_b WHERE branch_id IS NOT NULL AND country IS NOT NULL AND operating_cost IS NOT NULL),
in_s AS (SELECT DISTINCT * FROM financial_statements),
ok_s AS (
    SELECT month FROM in_s
    WHERE month IS NOT NULL AND interest_income IS NOT NULL AND interest_expense IS NOT NULL
      AND fee_income IS NOT NULL AND operating_cost IS NOT NULL AND net_profit IS NOT NULL
)
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_read,
       (SELECT count(*) FROM customers) - (SELECT count(*) FROM in_c) AS duplicates_dropped,
       (SELECT count(*) FROM in_c) - (SELECT count(*) FROM ok_c) AS rows_quarantined,
       (SELECT count(*) FROM ok_c) AS rows_written
UNION ALL SELECT 'accounts', (SELECT count(*) FROM accounts), (SELECT count(*) FROM accounts) - (SELECT count(*) FROM in_a),
       (SELECT count(*) FROM in_a) - (SELECT count(*) FROM ok_a), (SELECT count(*) FROM ok_a)
UNION ALL SELECT 'loans', (SELECT count(*) FROM loans), (SELECT count(*) FROM loans) - (SELECT count(*) FROM in_l),
       (SELECT count(*) FROM in_l) - (SELECT count(*) FROM ok_l), (SELECT count(*) FROM ok_l)
UNION ALL SELECT 'bank_transactions', (SELECT count(*) FROM bank_transactions),
       (SELECT count(*) FROM bank_transactions) - (SELECT count(*) FROM in_t),
       (SELECT count(*) FROM in_t) - (SELECT count(*) FROM ok_t), (SELECT count(*) FROM ok_t)
UNION ALL SELECT 'branches', (SELECT count(*) FROM branches), (SELECT count(*) FROM branches) - (SELECT count(*) FROM in_b),
       (SELECT count(*) FROM in_b) - (SELECT count(*) FROM ok_b), (SELECT count(*) FROM ok_b)
UNION ALL SELECT 'financial_statements', (SELECT count(*) FROM financial_statements),
       (SELECT count(*) FROM financial_statements) - (SELECT count(*) FROM in_s),
       (SELECT count(*) FROM in_s) - (SELECT count(*) FROM ok_s), (SELECT count(*) FROM ok_s)
