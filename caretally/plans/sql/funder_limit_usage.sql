WITH monthly AS (
    SELECT funder_id, strftime(claim_date, '%Y-%m') AS month_label, funder_name, claim_limit,
        sum(claim_amount)::DECIMAL(20, 2) AS approved_amount
    FROM current_claims JOIN current_funders USING (funder_id)
    WHERE claim_status = 'Approved'
    GROUP BY ALL
)
SELECT *,
    (sum(approved_amount) OVER (PARTITION BY funder_id ORDER BY month_label))::DECIMAL(20, 2)
        AS cumulative_amount,
    CASE WHEN claim_limit > 0 THEN 100 * cumulative_amount / claim_limit END AS limit_used_pct,
    cumulative_amount > claim_limit AS over_limit
FROM monthly
