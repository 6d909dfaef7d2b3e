SELECT row_number() OVER most_used AS position, *
FROM allocation_utilization
WINDOW most_used AS (
    ORDER BY coalesce(100 * total_approved_spend / nullif(100 * allocated_amount, 0), 0) DESC,
        row_no
)
