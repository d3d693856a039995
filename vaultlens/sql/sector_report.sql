-- Reference result of sector_report, in DuckDB SQL over the raw tables.
SELECT sector, loan_count, total_exposure, defaulted_count, default_rate, exposure_pct,
       CASE WHEN coalesce(total_exposure, 0) >= 1e9 THEN printf('$%.2fB', round_even(coalesce(total_exposure,0) / 1e9 * 100, 0) / 100)
     WHEN coalesce(total_exposure, 0) >= 1e6 THEN printf('$%.2fM', round_even(coalesce(total_exposure,0) / 1e6 * 100, 0) / 100)
     WHEN coalesce(total_exposure, 0) >= 1e3 THEN printf('$%.2fK', round_even(coalesce(total_exposure,0) / 1e3 * 100, 0) / 100)
     ELSE printf('$%.2f', round_even(coalesce(total_exposure,0) * 100, 0) / 100) END AS formatted_exposure,
       printf('%.2f%%', round_even(coalesce(default_rate, 0) * 100, 0) / 100) AS formatted_default_rate,
       printf('%.2f%%', round_even(coalesce(exposure_pct, 0) * 100, 0) / 100) AS formatted_exposure_pct,
       CASE WHEN default_rate IS NULL THEN NULL WHEN default_rate > 5 THEN 'high'
            WHEN default_rate > 2 THEN 'medium' ELSE 'low' END AS risk_band
FROM secx ORDER BY total_exposure DESC, sector NULLS FIRST
