FROM quality_report WHERE check_name NOT IN ('unique_id', 'duplicates', 'foreign_key')
