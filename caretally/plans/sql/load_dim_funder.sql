SELECT DISTINCT ON (funder_id) * EXCLUDE (row_no) FROM loadable_funders ORDER BY row_no DESC
