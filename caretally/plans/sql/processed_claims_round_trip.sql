SELECT * REPLACE (
    nullif(claim_id, '') AS claim_id, nullif(visit_id, '') AS visit_id,
    nullif(client_id, '') AS client_id, nullif(funder_id, '') AS funder_id,
    nullif(claim_status, '') AS claim_status, nullif(rejection_reason, '') AS rejection_reason
)
FROM valid_claims
