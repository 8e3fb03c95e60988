-- ad_cnf rows as bracketed comma-separated lines, NULL written as null.
SELECT '[' || coalesce(token, 'null') || ',' || coalesce(game_id, 'null') || ',' || coalesce(source, 'null') || ']' AS line
FROM ad_cnf
