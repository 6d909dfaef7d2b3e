SELECT row_number() OVER queue AS position, exception_id, claim_id, client_id, funder_id, priority,
    detected_date, exception_amount,
    (sum(exception_amount) OVER queue)::DECIMAL(20, 2) AS cumulative_exposure
FROM current_exceptions LEFT JOIN current_claims USING (claim_id)
WHERE exception_status != 'Resolved'
WINDOW queue AS (
    ORDER BY list_position(['High', 'Medium'], priority) NULLS LAST, exception_amount DESC,
        exception_id
)
