SELECT server_name, schema_name, t.event_table AS table_name, t.object_name AS trigger_name,
       t.action_timing AS trigger_type, t.event_manipulation AS triggering_event,
       t.action_orientation = 'ROW' AS for_each_row, NULL::VARCHAR AS when_clause,
       'REFERENCING NEW AS NEW OLD AS OLD' AS referencing_names, t.body_text AS trigger_body
FROM {{user_code}} t
WHERE t.object_type = 'TRIGGER'
