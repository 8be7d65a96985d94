SELECT DISTINCT receipt_no, rental_id, extracted_at, parent_seen_at,
       if(parent_seen_at IS NULL, 'parent_missing', 'parent_late') AS status
FROM payments
LEFT JOIN (SELECT rental_id, min(extracted_at) AS parent_seen_at FROM rentals GROUP BY ALL) USING (rental_id)
WHERE rental_id IS NOT NULL AND ifnull(parent_seen_at > extracted_at + INTERVAL 336 HOUR, true)
