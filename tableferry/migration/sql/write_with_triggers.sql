-- The shop's triggers, worked out by hand. A new rental pays a deposit by voucher, which is capped at 20.
WITH first_load AS (
    SELECT rental_id, addons AS old_addons FROM rentals WHERE extracted_at < TIMESTAMP '2024-01-01'
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC, extracted_at DESC) = 1
), merged AS (
    SELECT rental_id, if(merge_action = 'inserted', ifnull(store_no, 0), store_no) AS store_no, returned_at,
           CASE merge_action WHEN 'inserted' THEN lower(ifnull(addons, ''))
                             WHEN 'updated' THEN ifnull(nullif(addons, ''), old_addons)
                             ELSE addons END AS addons,
           merge_action
    FROM {{catch_up_upsert}} LEFT JOIN first_load USING (rental_id)
), linked AS (
    SELECT rental_id, amount FROM payments JOIN merged USING (rental_id)
    WHERE NOT ifnull(merge_action = 'updated' AND paid_at > returned_at, false)
    UNION ALL SELECT rental_id, if(addons = '', 5, 20) FROM merged WHERE merge_action = 'inserted'
)
SELECT merged.*, count(linked.rental_id) AS n_payments, ifnull(sum(amount), 0)::DECIMAL(38, 2) AS total_amount
FROM merged LEFT JOIN linked ON linked.rental_id = merged.rental_id
GROUP BY ALL
