-- Reference result of risk_chart_components, in DuckDB SQL over the raw tables.
SELECT 'npl' AS component, least(npl * 10, 40) AS score FROM rk
UNION ALL SELECT 'liquidity', least(abs(ldr - 90) * 0.5, 20) FROM rk
UNION ALL SELECT 'default', least(rv * 3, 30) FROM rk
UNION ALL SELECT 'concentration', 10.0
