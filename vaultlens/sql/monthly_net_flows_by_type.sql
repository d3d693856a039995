-- Reference result of monthly_net_flows_by_type, in DuckDB SQL over the raw tables.
SELECT strftime(transaction_date, '%Y-%m') AS month,
       CASE WHEN lower(trim(transaction_type)) IN ('deposit', 'withdrawal', 'transfer', 'fee', 'interest')
            THEN lower(trim(transaction_type)) ELSE 'other' END AS transaction_type,
       count(*) AS txn_count,
       coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS inflow,
       coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0) AS outflow,
       coalesce(sum(amount), 0) AS net_amount
FROM txn
GROUP BY 1, 2
