-- Reference result of monthly_flows_by_country_segment, in DuckDB SQL over the raw tables.
SELECT strftime(t.transaction_date, '%Y-%m') AS month, c.country, c.segment,
       count(*) AS txn_count, count(DISTINCT t.account_id) AS active_accounts, coalesce(sum(t.amount), 0) AS net_amount
FROM txn t JOIN accounts a ON a.account_id = t.account_id JOIN cust c ON c.customer_id = a.customer_id
WHERE t.transaction_date IS NOT NULL
GROUP BY 1, 2, 3
