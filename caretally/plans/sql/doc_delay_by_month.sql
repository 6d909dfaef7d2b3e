SELECT strftime(service_date, '%Y-%m') AS month_label, count(*) AS delay_count,
    avg(documentation_delay_days) AS avg_delay_days,
    avg(avg_delay_days) OVER () AS mean_of_monthly_means
FROM valid_visits
WHERE documentation_delay_days > 0
GROUP BY month_label
