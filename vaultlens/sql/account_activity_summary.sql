-- Reference result of account_activity_summary, in DuckDB SQL over the raw tables.
SELECT account_id, count(*) AS txn_count,
       coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS inflow,
       coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0) AS outflow,
       coalesce(sum(amount), 0) AS net_amount,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM txn WHERE account_id IS NOT NULL GROUP BY account_id
