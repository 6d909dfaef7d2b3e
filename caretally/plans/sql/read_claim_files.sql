WITH lines AS (FROM split_lines WHERE source_table = 'claims'),
shaped AS (
    SELECT d.line_id, d.file_name, [
        'claim_id', 'visit_id', 'client_id', 'funder_id', 'claim_date', 'claim_amount',
        'claim_status', 'rejection_reason', 'submitted_late_flag', 'duplicate_candidate_flag'
    ] AS wanted, d.fields, h.fields AS header, CASE
        WHEN list_has_all(h.fields, wanted[:7]) IS NOT TRUE THEN 'missing_columns'
        WHEN len(d.fields) != len(h.fields) THEN 'malformed'
    END AS fault
    FROM lines d LEFT JOIN lines h ON h.file_name = d.file_name AND h.line_no = 1
    WHERE d.line_no != 1 AND d.line_text != ''
),
picked AS (
    SELECT *, [if(fault ISNULL, fields[list_position(header, n)], NULL) FOR n IN wanted] AS texts
    FROM shaped
),
typed AS (
    SELECT line_id, file_name, fault, texts, {
        claim_id: texts[1], visit_id: texts[2], client_id: texts[3], funder_id: texts[4],
        claim_date: CASE WHEN regexp_full_match(texts[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(texts[5] AS DATE) END,
        claim_amount: CASE WHEN regexp_full_match(texts[6], '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(texts[6] AS DECIMAL(10, 2)) END,
        claim_status: texts[7], rejection_reason: texts[8],
        submitted_late_flag: CASE lower(texts[9]) WHEN 'true' THEN true WHEN 'false' THEN false END,
        duplicate_candidate_flag:
            CASE lower(texts[10]) WHEN 'true' THEN true WHEN 'false' THEN false END
    } AS claim
    FROM picked
)
SELECT line_id, file_name, coalesce(fault, CASE
    WHEN list_count(map_values(claim::MAP(VARCHAR, VARCHAR))) < list_count(texts) THEN 'bad_value'
    ELSE 'ok'
END) AS outcome, claim.*
FROM typed
