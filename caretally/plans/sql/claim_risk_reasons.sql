SELECT row_no, claim_id, coalesce(nullif(concat_ws(
    '; ',
    CASE WHEN delay < 0 THEN NULL WHEN delay = 0 THEN 'No delay'
        WHEN delay <= 5 THEN 'Minor delay (1-5d)' WHEN delay <= 15 THEN 'Moderate delay (6-15d)'
        WHEN delay <= 100 THEN 'Severe delay (>15d)' END,
    CASE submitted_late_flag WHEN true THEN 'Late submission' WHEN false THEN 'On-time' END,
    CASE duplicate_candidate_flag
        WHEN true THEN 'Duplicate candidate' WHEN false THEN 'No duplicate flag' END,
    CASE WHEN claim_amount = 0 THEN 'Low value' WHEN claim_amount <= 200 THEN 'Medium value'
        WHEN claim_amount <= 500 THEN 'High value'
        WHEN claim_amount <= 10000 THEN 'Very high value' END,
    CASE WHEN kind IN ('Provincial', 'Federal', 'Municipal', 'Unknown') THEN kind || ' funder'
        WHEN kind = 'Private Insurance' THEN 'Private insurance' END
), ''), 'Standard review') AS reason_summary
FROM (
    SELECT *, coalesce(documentation_delay_days, 0) AS delay,
        coalesce(funding_type, 'Unknown') AS kind
    FROM detailed_claims
)
