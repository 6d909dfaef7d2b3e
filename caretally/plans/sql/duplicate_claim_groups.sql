WITH RECURSIVE links(one, other) AS (
    SELECT a.claim_id, b.claim_id FROM current_claims a JOIN current_claims b USING (visit_id)
    UNION
    SELECT a.claim_id, b.claim_id
    FROM current_claims a JOIN current_claims b USING (client_id, claim_date, claim_amount)
),
reached(claim_id, partner) AS (
    FROM links
    UNION
    SELECT claim_id, other FROM reached JOIN links ON one = partner
)
SELECT claim_id, group_id, count(*) OVER members AS group_size,
    (sum(claim_amount) OVER members)::DECIMAL(20, 2) AS group_amount,
    count(*) FILTER (duplicate_candidate_flag) OVER members AS flagged_claims
FROM (SELECT claim_id, min(partner) AS group_id FROM reached GROUP BY ALL)
JOIN current_claims USING (claim_id)
WINDOW members AS (PARTITION BY group_id)
QUALIFY group_size > 1
