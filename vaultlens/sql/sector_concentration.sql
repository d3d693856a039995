-- Reference result of sector_concentration, in DuckDB SQL over the raw tables.
SELECT hhi, concentration_score FROM conc
