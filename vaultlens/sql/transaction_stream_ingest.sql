-- Reference result of transaction_stream_ingest, in DuckDB SQL over the raw tables.
SELECT transaction_id, account_id, transaction_date, amount,
       CASE WHEN lower(trim(transaction_type)) IN ('deposit', 'withdrawal', 'transfer', 'fee', 'interest')
            THEN lower(trim(transaction_type)) ELSE transaction_type END AS transaction_type,
       recorded_at
FROM txn
