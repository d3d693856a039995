-- Deposits and loans of corporate customers per country.
SELECT country, count(*) AS customers, sum(num_deposit_accounts) AS accounts, sum(deposits) AS deposits,
       sum(num_loans) AS loans, sum(loan_total) AS lent
FROM pos WHERE segment = 'corporate' GROUP BY country
