-- Reference result of loan_to_deposit, in DuckDB SQL over the raw tables.
SELECT ldr FROM rk
