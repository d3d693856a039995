-- Reference result of default_rate_by_rate_band, in DuckDB SQL over the raw tables.
SELECT c.segment,
       CAST(floor(CAST(round(l.interest_rate * 10000) AS BIGINT) / 200) * 200 / 100.0 AS DOUBLE) AS rate_band_pct,
       count(*) AS num_loans,
       count(*) FILTER (WHERE l.default_flag = 1) AS defaulted_loans,
       coalesce(sum(l.loan_amount), 0) AS total_loans,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE (count(*) FILTER (WHERE l.default_flag = 1))::DOUBLE / count(*) * 100 END AS default_rate
FROM loan l LEFT JOIN cust c USING (customer_id)
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
