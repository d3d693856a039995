-- Reference result of top_accounts_by_activity, in DuckDB SQL over the raw tables.
SELECT CAST(row_number() OVER (ORDER BY txn_count DESC, account_id) AS INTEGER) AS rank, account_id, txn_count,
       txn_count::DOUBLE / sum(txn_count) OVER () * 100 AS share_pct
FROM (SELECT account_id, count(*) AS txn_count FROM txn WHERE account_id IS NOT NULL GROUP BY account_id)
ORDER BY rank LIMIT 10
