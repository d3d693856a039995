-- Transactions whose size exceeds the mean of all earlier days' by over 4 standard deviations.
, sized AS (
    SELECT transaction_id, account_id, transaction_date, amount, abs(amount) AS size
    FROM txn WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
),
history AS (
    SELECT transaction_id, account_id, transaction_date, amount, size,
           count(*) OVER earlier AS history_count, avg(size) OVER earlier AS usual_size, stddev_pop(size) OVER earlier AS deviation
    FROM sized
    WINDOW earlier AS (PARTITION BY account_id ORDER BY transaction_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT transaction_id, account_id, transaction_date, amount, history_count, usual_size, usual_size + 4 * deviation AS size_limit
FROM history WHERE history_count >= 10 AND size > usual_size + 4 * deviation
