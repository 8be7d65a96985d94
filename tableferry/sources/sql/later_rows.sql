-- The different rows of later_objects that have every value which their relation requires.
SELECT DISTINCT * FROM later_objects
WHERE CASE relation_name
          WHEN 'schemas' THEN default_charset || default_collation || server_version
          WHEN 'tables' THEN table_name || table_type || create_time
          WHEN 'constraints' THEN table_name || constraint_name || constraint_type || is_enforced
          WHEN 'statistics' THEN table_name || index_name || seq_in_index || non_unique || index_type
          WHEN 'partitions' THEN table_name
          WHEN 'grants' THEN table_name || grantee || privilege_type || is_grantable
      END IS NOT NULL
