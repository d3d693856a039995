-- Reference result of risk_overview, in DuckDB SQL over the raw tables.
SELECT rv AS rate_by_value, npl AS npl_ratio, risk_index,
       CASE WHEN risk_index < 30 THEN 'low' WHEN risk_index < 60 THEN 'medium' ELSE 'high' END AS risk_level
FROM idx
