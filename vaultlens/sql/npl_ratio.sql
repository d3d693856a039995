-- Reference result of npl_ratio, in DuckDB SQL over the raw tables.
SELECT npl AS npl_ratio FROM rk
