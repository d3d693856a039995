-- Stretches of 180 days and more without customer activity on deposit accounts.
, active AS (
    SELECT DISTINCT account_id, transaction_date AS last_active FROM txn
    WHERE transaction_date IS NOT NULL AND lower(trim(transaction_type)) NOT IN ('fee', 'interest')
),
steps AS (SELECT *, lead(last_active) OVER (PARTITION BY account_id ORDER BY last_active) AS reactivated FROM active),
spans AS (
    SELECT *, CAST(coalesce(reactivated, (SELECT max(transaction_date) FROM txn)) - last_active AS INT) AS dormant_days FROM steps
)
SELECT account_id, customer_id, last_active, reactivated, dormant_days, balance
FROM acct JOIN spans USING (account_id) WHERE is_dep AND dormant_days >= 180
UNION ALL
SELECT account_id, customer_id, NULL, NULL, NULL, balance
FROM acct WHERE is_dep AND account_id NOT IN (SELECT account_id FROM active WHERE account_id IS NOT NULL)
