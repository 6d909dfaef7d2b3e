SELECT (row_number() OVER (ORDER BY count(*) DESC, city))::INT AS position, city,
    count(*) AS delay_count
FROM valid_visits JOIN current_clients USING (client_id)
WHERE documentation_delay_days > 0 AND city NOTNULL
GROUP BY city
QUALIFY position <= 10
