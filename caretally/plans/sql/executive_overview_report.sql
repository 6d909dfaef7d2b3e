WITH in_cities AS (
    FROM detailed_claims
    QUALIFY count(city) OVER () = 0 OR (city NOTNULL AND dense_rank() OVER (ORDER BY city) <= 5)
),
in_programs AS (
    FROM in_cities
    QUALIFY count(service_program) OVER () = 0
        OR (service_program NOTNULL AND dense_rank() OVER (ORDER BY service_program) <= 3)
),
kept AS (
    FROM in_programs
    QUALIFY count(funder_name) OVER () = 0
        OR (funder_name NOTNULL AND dense_rank() OVER (ORDER BY funder_name) <= 3)
)
SELECT kept_claims, executive_kpis.* REPLACE (
    claimed AS total_claim_dollars,
    approved AS approved_claim_dollars,
    coalesce(round_even(100000 * approved / nullif(100 * claimed, 0), 0) / 10, 0) AS approval_rate
)
FROM executive_kpis POSITIONAL JOIN (
    SELECT count(*) AS kept_claims, coalesce(sum(claim_amount), 0)::DECIMAL(20, 2) AS claimed,
        coalesce(sum(claim_amount) FILTER (claim_status = 'Approved'), 0)::DECIMAL(20, 2)
            AS approved
    FROM kept
)
