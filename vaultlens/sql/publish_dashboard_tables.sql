-- Reference result of publish_dashboard_tables, in DuckDB SQL over the raw tables.
SELECT 'bank_overview' AS table_name, CAST(1 AS BIGINT) AS row_count
UNION ALL SELECT 'monthly_performance', (SELECT count(*) FROM mp)
UNION ALL SELECT 'period_summary', 1
UNION ALL SELECT 'risk_overview', 1
UNION ALL SELECT 'sector_report', (SELECT count(*) FROM secx)
UNION ALL SELECT 'risk_chart_components', 4
UNION ALL SELECT 'country_report', (SELECT count(*) FROM (SELECT country FROM pos GROUP BY country))
UNION ALL SELECT 'segment_report', (SELECT count(*) FROM (SELECT segment FROM pos GROUP BY segment))
