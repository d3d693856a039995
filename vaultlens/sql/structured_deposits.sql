-- Customers whose deposits below 10,000 add up to it within seven days.
, small AS (
    SELECT customer_id, account_id, transaction_date AS day, amount
    FROM txn JOIN accounts USING (account_id)
    WHERE lower(trim(transaction_type)) = 'deposit' AND amount > 0 AND amount < 10000 AND transaction_date IS NOT NULL
)
SELECT d.customer_id, d.day AS window_end, count(*) AS num_deposits, count(DISTINCT s.account_id) AS num_accounts,
       round(sum(s.amount), 2) AS total_amount
FROM (SELECT DISTINCT customer_id, day FROM small) d
JOIN small s ON s.customer_id = d.customer_id AND s.day BETWEEN d.day - 6 AND d.day
GROUP BY d.customer_id, d.day HAVING round(sum(s.amount), 2) >= 10000
