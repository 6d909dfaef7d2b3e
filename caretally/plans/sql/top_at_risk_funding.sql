WITH budgets AS (
    SELECT client_id, funder_id, funder_name, allocated_amount,
        count(DISTINCT allocation_id) AS allocations,
        sum(claim_amount)::DECIMAL(20, 2) AS total_claim_spend
    FROM current_allocations
    JOIN current_funders USING (funder_id)
    JOIN current_claims USING (client_id, funder_id)
    WHERE claim_status = 'Approved' AND allocated_amount > 0
    GROUP BY ALL
),
alerts AS (
    SELECT *, round(100000 * total_claim_spend / (100 * allocated_amount)) / 10 AS utilization_pct,
        (allocated_amount - total_claim_spend)::DECIMAL(20, 2) AS remaining_funding
    FROM budgets
    WHERE total_claim_spend >= 0.9 * allocated_amount
)
SELECT (row_number() OVER most_used)::INT AS position, *
FROM alerts
WINDOW most_used AS (ORDER BY utilization_pct DESC, client_id, funder_id, allocated_amount)
QUALIFY position <= 20
