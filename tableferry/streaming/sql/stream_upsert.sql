SELECT DISTINCT ON (rental_id) * FROM rentals ORDER BY rental_id, last_update DESC, extracted_at DESC
