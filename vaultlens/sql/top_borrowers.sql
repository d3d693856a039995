-- Reference result of top_borrowers, in DuckDB SQL over the raw tables.
SELECT CAST(row_number() OVER (ORDER BY exposure DESC, customer_id) AS INTEGER) AS rank, customer_id, num_loans,
       exposure, defaulted_exposure,
       CASE WHEN sum(exposure) OVER () = 0 THEN NULL ELSE exposure / sum(exposure) OVER () * 100 END AS share_pct
FROM (SELECT customer_id, count(*) AS num_loans, coalesce(sum(loan_amount), 0) AS exposure,
             coalesce(sum(CASE WHEN default_flag = 1 THEN loan_amount END), 0) AS defaulted_exposure
      FROM loan GROUP BY customer_id)
ORDER BY rank LIMIT 20
