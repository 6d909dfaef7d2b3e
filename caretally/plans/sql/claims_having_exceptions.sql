SELECT claim_id, count(*) AS exception_rows FROM valid_exceptions GROUP BY ALL
