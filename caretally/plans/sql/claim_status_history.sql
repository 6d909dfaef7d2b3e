WITH openings AS (
    FROM (FROM current_claims UNION ALL BY NAME FROM valid_claim_changes)
    WINDOW versions AS (PARTITION BY claim_id ORDER BY change_no NULLS FIRST)
    QUALIFY claim_amount IS DISTINCT FROM lag(claim_amount) OVER versions
        OR claim_status IS DISTINCT FROM lag(claim_status) OVER versions
)
SELECT claim_id, (row_number() OVER periods)::INT AS period_no, claim_status, claim_amount,
    changed_at AS valid_from, lead(changed_at) OVER periods AS valid_to,
    lead(claim_id) OVER periods ISNULL AS is_current
FROM openings
WINDOW periods AS (PARTITION BY claim_id ORDER BY change_no NULLS FIRST)
