-- Reference result of branch_costs, in DuckDB SQL over the raw tables.
SELECT country, total_operating_cost FROM bcost
