WITH budgets AS (
    SELECT client_id, funder_id, sum(allocated_amount)::DECIMAL(20, 2) AS total_allocated
    FROM current_allocations
    GROUP BY ALL
),
spending AS (
    SELECT *,
        sum(claim_amount) OVER (PARTITION BY client_id, funder_id ORDER BY claim_date) AS spent
    FROM current_claims
    WHERE claim_status = 'Approved'
)
SELECT client_id, funder_id, total_allocated,
    coalesce(sum(claim_amount), 0)::DECIMAL(20, 2) AS approved_spend,
    min(claim_date) FILTER (10 * spent >= 9 * total_allocated) AS alert_date,
    min(claim_date) FILTER (spent > total_allocated) AS overrun_date
FROM budgets LEFT JOIN spending USING (client_id, funder_id)
WHERE total_allocated > 0
GROUP BY ALL
