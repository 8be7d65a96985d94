WITH regions AS (
    SELECT * FROM {{archive_partitions}} WHERE table_name = 'rentals_by_region'
), items AS (
    SELECT partition_name, trim(unnest(string_split(partition_description, ','))) AS item FROM regions
)
SELECT rental_id, extracted_at, store_no,
       coalesce(
           (SELECT min(partition_name) FROM items
            WHERE if(store_no IS NULL, item = 'NULL', try_cast(item AS HUGEINT) = store_no)),
           (SELECT min(partition_name) FROM regions WHERE partition_description IS NULL)
       ) AS partition_name
FROM rentals
