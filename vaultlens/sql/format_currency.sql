-- Reference result of format_currency, in DuckDB SQL over the raw tables.
SELECT account_id, balance, CASE WHEN coalesce(balance, 0) >= 1e9 THEN printf('$%.2fB', round_even(coalesce(balance,0) / 1e9 * 100, 0) / 100)
     WHEN coalesce(balance, 0) >= 1e6 THEN printf('$%.2fM', round_even(coalesce(balance,0) / 1e6 * 100, 0) / 100)
     WHEN coalesce(balance, 0) >= 1e3 THEN printf('$%.2fK', round_even(coalesce(balance,0) / 1e3 * 100, 0) / 100)
     ELSE printf('$%.2f', round_even(coalesce(balance,0) * 100, 0) / 100) END AS formatted FROM accounts
