-- The schemas that belong to a server itself.
SELECT unnest(['information_schema', 'mysql', 'performance_schema', 'sys'])
