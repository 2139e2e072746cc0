SELECT line_id, file_name, line_no, line_text,
       CASE WHEN fields IS NULL THEN 'bad_quote'
            WHEN len(fields) != 28 THEN 'field_count'
            WHEN fields[1] IS NULL THEN 'missing_id'
            WHEN bad_column IS NOT NULL THEN 'bad_number' END AS reason,
       if(reason = 'bad_number', bad_column, NULL) AS column_name
FROM ${split_lines}
LEFT JOIN (
    SELECT line_id, min_by(column_name, position) AS bad_column
    FROM ${line_fields}
    WHERE data_type != 'VARCHAR' AND class = 'text' OR data_type = 'BIGINT' AND class = 'decimal'
    GROUP BY line_id
) USING (line_id)
WHERE reason IS NOT NULL
