SELECT service_type, count(*) AS delay_count, avg(documentation_delay_days) AS avg_delay_days
FROM valid_visits
WHERE documentation_delay_days > 0 AND service_type NOTNULL
GROUP BY ALL
