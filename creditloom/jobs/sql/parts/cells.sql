-- A table's rows, each repeated per column with that column's name, type, text and position.
SELECT *,
       unnest(list_value(UNPACK(alias(COLUMNS(*))))) AS column_name,
       unnest(list_value(UNPACK(typeof(COLUMNS(*))))) AS data_type,
       unnest(list_value(UNPACK(COLUMNS(*)::VARCHAR))) AS text,
       generate_subscripts(list_value(UNPACK(alias(COLUMNS(*)))), 1)::INT AS position
FROM ${table}
