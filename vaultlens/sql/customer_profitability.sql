-- Per customer: loan interest and fees of 2024, less interest paid.
, lent AS (
    SELECT customer_id, sum(loan_amount * interest_rate) AS loan_interest FROM loan WHERE default_flag IS DISTINCT FROM 1 GROUP BY customer_id
),
charged AS (
    SELECT customer_id,
           sum(CASE WHEN lower(trim(transaction_type)) = 'fee' THEN -amount END) AS fees,
           sum(CASE WHEN lower(trim(transaction_type)) = 'interest' THEN amount END) AS interest_paid
    FROM txn JOIN accounts USING (account_id) WHERE year(transaction_date) = 2024 GROUP BY customer_id
)
SELECT customer_id, country, segment, coalesce(loan_interest, 0) AS loan_interest, coalesce(fees, 0) AS fees,
       coalesce(interest_paid, 0) AS interest_paid, coalesce(loan_interest, 0) + coalesce(fees, 0) - coalesce(interest_paid, 0) AS contribution
FROM cust LEFT JOIN lent USING (customer_id) LEFT JOIN charged USING (customer_id)
