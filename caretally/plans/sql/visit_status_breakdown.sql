SELECT visit_status, count(*) AS visit_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM valid_visits
WHERE visit_status NOTNULL
GROUP BY visit_status
