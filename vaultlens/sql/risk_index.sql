-- Reference result of risk_index, in DuckDB SQL over the raw tables.
SELECT npl_score, ldr_score, default_score, concentration_score, risk_index FROM idx
