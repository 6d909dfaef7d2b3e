WITH years(y) AS (
    SELECT 2024
    UNION SELECT year(service_date) FROM valid_visits
    UNION SELECT year(claim_date) FROM valid_claims
    UNION SELECT year(detected_date) FROM valid_exceptions
    UNION SELECT year(allocation_start_date) FROM valid_allocations
),
calendar(d) AS (
    SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE
    FROM years
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, year(d)::INT AS year, month(d)::INT AS month,
    day(d)::INT AS day, (isodow(d) - 1)::INT AS day_of_week, d AS date_string,
    quarter(d)::INT AS quarter
FROM calendar
