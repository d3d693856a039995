-- Reference result of filter_customers, in DuckDB SQL over the raw tables.
SELECT customer_id, country, segment, join_date FROM cust
