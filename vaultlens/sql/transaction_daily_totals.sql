-- Reference result of transaction_daily_totals, in DuckDB SQL over the raw tables.
SELECT transaction_date,
       CASE WHEN lower(trim(transaction_type)) IN ('deposit', 'withdrawal', 'transfer', 'fee', 'interest')
            THEN lower(trim(transaction_type)) ELSE 'other' END AS transaction_type,
       count(*) AS txn_count, coalesce(sum(amount), 0) AS total_amount,
       coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS inflow,
       coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0) AS outflow
FROM txn GROUP BY 1, 2
