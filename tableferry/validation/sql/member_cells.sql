-- The non-null values of enum and set columns, with the members that are declared for them.
SELECT *,
       list_transform(regexp_extract_all(column_type, $$'((?:[^']|'')*)'$$, 1),
                      lambda member: replace(member, $$''$$, $$'$$)) AS members
FROM {{shop_cells}}
WHERE data_type IN ('enum', 'set') AND cell IS NOT NULL
