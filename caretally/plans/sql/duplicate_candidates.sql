SELECT row_number() OVER (ORDER BY claim_amount DESC, claim_id) AS position, * EXCLUDE (row_no)
FROM current_claims
WHERE duplicate_candidate_flag
