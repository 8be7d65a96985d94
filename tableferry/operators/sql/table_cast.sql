WITH convertible AS MATERIALIZED (SELECT * FROM films ANTI JOIN {{table_cast_rejects}} USING (film_id))
SELECT * REPLACE (
    release_year::SMALLINT AS release_year, rental_days::SMALLINT AS rental_days,
    rental_rate::DECIMAL(4, 2) AS rental_rate, stock_count::INT AS stock_count, play_count::BIGINT AS play_count,
    score::DOUBLE AS score, epoch(run_time::TIME)::INT AS run_time,
    CASE WHEN octet_length(flag_bits) = 0 THEN '' ELSE flag_bits::BIT::VARCHAR END AS flag_bits,
    released_on::DATE AS released_on, last_update::TIMESTAMP AS last_update
)
FROM convertible
