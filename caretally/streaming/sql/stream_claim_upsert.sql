SELECT * EXCLUDE (row_no, change_no, changed_at, turn) REPLACE (
        arg_min(claim_date, turn) OVER record AS claim_date,
        submitted_late_flag IS TRUE AS submitted_late_flag,
        duplicate_candidate_flag IS TRUE AS duplicate_candidate_flag),
    strftime(v.claim_date, '%Y%m%d')::INT AS date_key, change_no AS last_change_no
FROM claim_versions v
WINDOW record AS (PARTITION BY claim_id)
QUALIFY change_no = max(change_no) OVER record
