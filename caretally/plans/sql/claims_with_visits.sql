SELECT c.* RENAME (client_id AS client_id_claim),
    v.* EXCLUDE (row_no, visit_id) RENAME (client_id AS client_id_visit),
    coalesce(c.client_id != v.client_id, false) AS client_differs
FROM valid_claims c LEFT JOIN current_visits v ON v.visit_id = c.visit_id
