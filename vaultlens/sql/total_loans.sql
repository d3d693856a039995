-- Reference result of total_loans, in DuckDB SQL over the raw tables.
SELECT total_loans FROM book
