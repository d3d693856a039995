-- Reference result of sector_exposure, in DuckDB SQL over the raw tables.
SELECT sector, loan_count, total_exposure, defaulted_exposure, defaulted_count, default_rate, exposure_pct
FROM secx ORDER BY total_exposure DESC, sector NULLS FIRST
