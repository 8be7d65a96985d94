WITH routines AS (
    SELECT * FROM {{user_code}} WHERE object_type IN ('FUNCTION', 'PROCEDURE')
), entries AS (
    SELECT *, concat_ws(' ', param_mode, param_name, param_type) AS entry
    FROM (SELECT server_name, schema_name, object_name, unnest(params, recursive := true) FROM routines)
), signatures AS (
    SELECT server_name, schema_name, object_name,
           object_name || ' ( ' || string_agg(entry, ', ' ORDER BY ordinal_position, entry) || ' )' AS signature
    FROM entries
    WHERE ordinal_position >= 1
    GROUP BY server_name, schema_name, object_name
)
SELECT server_name, schema_name, object_name AS function_name, object_type = 'PROCEDURE' AS is_procedure,
       concat('CREATE ', object_type, ' ', signature, if(is_procedure, '', concat(' RETURNS', ' ' || return_type)),
              ' ' || body_text) AS source
FROM routines JOIN signatures USING (server_name, schema_name, object_name)
