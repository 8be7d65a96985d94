SELECT table_name, ifnull(max(auto_increment_value) + 1, 1) AS start_value
FROM (SELECT unnest(['films', 'rentals', 'payments']) AS table_name)
LEFT JOIN (SELECT * FROM src_tables WHERE server_name = 'db-home' AND schema_name = 'shop') USING (table_name)
GROUP BY ALL
