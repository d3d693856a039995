-- Reference result of total_deposits, in DuckDB SQL over the raw tables.
SELECT total_deposits FROM dep
