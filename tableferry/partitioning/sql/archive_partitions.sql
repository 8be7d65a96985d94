-- The named partitions of the archive schema; upper_bound is null where the description is no bound.
SELECT *,
       CASE WHEN partition_description = 'MAXVALUE' THEN 1e30::HUGEINT
            WHEN regexp_full_match(partition_description, '-?[0-9]+') THEN partition_description::HUGEINT
       END AS upper_bound
FROM src_partitions
WHERE server_name = 'db-home' AND schema_name = 'archive' AND partition_name IS NOT NULL
