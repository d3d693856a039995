-- Balances at past month ends: today's less what was dated, or recorded, after them.
, posted AS (
    SELECT a.account_id, m.month,
           sum(CASE WHEN strftime(x.transaction_date, '%Y-%m') > m.month THEN x.amount ELSE 0 END) AS dated,
           sum(CASE WHEN strftime(x.recorded_at, '%Y-%m') > m.month THEN x.amount ELSE 0 END) AS recorded
    FROM accounts a CROSS JOIN (SELECT DISTINCT month FROM stmt) m LEFT JOIN txn x ON x.account_id = a.account_id
    GROUP BY a.account_id, m.month
)
SELECT account_id, month, round_even(balance - coalesce(dated, 0), 2) AS value_balance, round_even(balance - coalesce(recorded, 0), 2) AS booked_balance
FROM accounts JOIN posted USING (account_id)
