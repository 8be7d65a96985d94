-- The shop's functions, worked out by hand.
SELECT call_no, object_name,
       CASE WHEN object_name IN ('Staff Label', 'copies_out', 'crew_takings', 'customer_spend', 'net_amount',
                                 'till_total') THEN 'ported'
            WHEN object_name IN ('best_rebate', 'chain_length', 'risk_grade') THEN 'manual'
            ELSE 'missing' END AS status,
       CASE object_name
           WHEN 'copies_out' THEN (
               SELECT count(DISTINCT rental_id) FROM rentals WHERE film_id = p_film AND returned_at IS NULL
           )
           WHEN 'crew_takings' THEN (
               SELECT ifnull(sum(amount), 0) FROM payments JOIN employees ON employee_id = staff_id
               WHERE manager_id = p_staff
           )
           WHEN 'customer_spend' THEN (
               SELECT sum(amount) FROM payments WHERE customer_id = p_customer AND paid_at < p_at
           )
           WHEN 'net_amount' THEN if(p_method = 'card', round(p_amount * 0.98, 2), p_amount)
           WHEN 'till_total' THEN (SELECT sum(amount) FROM payments WHERE till_no = p_till)
       END::DECIMAL(38, 2) AS number_result,
       CASE object_name WHEN 'Staff Label' THEN (
           SELECT concat_ws('; ', last_name, first_name) FROM employees WHERE employee_id = p_staff
       ) END AS text_result
FROM routine_calls
WHERE object_type = 'FUNCTION'
