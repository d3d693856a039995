-- Reference result of format_score, in DuckDB SQL over the raw tables.
SELECT risk_index, 100 - risk_index AS health_score,
       printf('%.1f/100', round_even(risk_index * 10, 0) / 10) AS risk_index_text,
       printf('%.1f/100', round_even((100 - risk_index) * 10, 0) / 10) AS health_score_text
FROM idx
