-- Every business value, with the shop schema's declaration of its column.
SELECT * FROM {{business_cells}} JOIN src_columns USING (table_name, column_name)
WHERE server_name = 'db-home' AND schema_name = 'shop'
