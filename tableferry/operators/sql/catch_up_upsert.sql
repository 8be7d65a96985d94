SELECT * EXCLUDE (extracted_at),
       CASE WHEN min(extracted_at) OVER (PARTITION BY rental_id) >= TIMESTAMP '2024-01-01' THEN 'inserted'
            WHEN extracted_at >= TIMESTAMP '2024-01-01' THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM rentals
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC, extracted_at DESC) = 1
