WITH leaves AS (
    SELECT partition_name AS parent, subpartition_name AS leaf, subpartition_position, upper_bound,
           count(*) OVER (PARTITION BY partition_name) AS modulus
    FROM {{archive_partitions}}
    WHERE table_name = 'payments_by_year' AND subpartition_name IS NOT NULL
), ranged AS (
    SELECT *,
           (SELECT first(parent ORDER BY upper_bound, parent) FROM leaves
            WHERE paid_at IS NULL OR upper_bound > year(paid_at)) AS source_partition_name
    FROM {{route_subpartition}}
), hashed AS (
    SELECT *,
           (SELECT min(leaf) FROM leaves
            WHERE parent = source_partition_name
              AND subpartition_position = 1 + ifnull(paid_at::DATE - DATE '1970-01-01' + 719528, 0) % modulus)
               AS source_subpartition_name
    FROM ranged
)
SELECT source_partition_name, source_subpartition_name, partition_name, subpartition_name,
       source_partition_name IS DISTINCT FROM partition_name
           OR source_subpartition_name IS DISTINCT FROM subpartition_name AS moved,
       count(*) AS n_rows
FROM hashed
GROUP BY ALL
