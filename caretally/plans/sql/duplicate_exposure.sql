SELECT funder_id, count(*) AS duplicate_count,
    sum(claim_amount)::DECIMAL(20, 2) AS duplicate_exposure,
    (sum(duplicate_count) OVER ())::BIGINT AS total_count,
    (sum(duplicate_exposure) OVER ())::DECIMAL(20, 2) AS total_exposure
FROM valid_claims
WHERE duplicate_candidate_flag AND funder_id NOTNULL
GROUP BY funder_id
