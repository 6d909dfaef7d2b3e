SELECT filter_name,
    (row_number() OVER (PARTITION BY filter_name ORDER BY option_value))::INT AS position,
    option_value
FROM (
    SELECT DISTINCT filter_name, option_value
    FROM detailed_claims
    UNPIVOT (option_value FOR filter_name IN (city, service_program, funder_name))
)
UNION ALL
SELECT 'service_date', unnest([1, 2]), unnest([min(service_date), max(service_date)])::VARCHAR
FROM detailed_claims
HAVING count(service_date) > 0
