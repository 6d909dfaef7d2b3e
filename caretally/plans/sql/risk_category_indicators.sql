WITH categories AS (
    SELECT row_no, claim_id, coalesce(funding_type, 'Unknown') AS funding_type,
        coalesce(service_type, 'Unknown') AS service_type
    FROM detailed_claims
),
levelled AS (
    SELECT *, (SELECT list_sort(list(DISTINCT funding_type))[2:] FROM categories) AS fundings,
        (SELECT list_sort(list(DISTINCT service_type))[2:] FROM categories) AS services
    FROM categories
)
SELECT * EXCLUDE (fundings, services),
    [(f = funding_type)::INT FOR f IN fundings] AS funding_indicators,
    [(s = service_type)::INT FOR s IN services] AS service_indicators
FROM levelled
