SELECT e.*, claim_amount, claim_status, client_id, funder_id
FROM valid_exceptions e LEFT JOIN current_claims USING (claim_id)
