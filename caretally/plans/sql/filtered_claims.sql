SELECT row_no, claim_id, claim_date, claim_amount, claim_status, service_date, city,
    service_program, funder_name
FROM detailed_claims
WHERE service_date BETWEEN '2024-04-01' AND '2024-09-30'
    AND city IN ('Torvalwick', 'Brennawick', 'Ostrel Landing')
    AND funder_name IN ('Norvane Care Fund', 'Hesperra Care Fund', 'Brightvarn Mutual')
