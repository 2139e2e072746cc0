-- Each field of the lines with sound quotes and 28 fields, with its column and its class.
SELECT *,
       CASE WHEN field IS NULL THEN 'missing'
            WHEN field SIMILAR TO '[+-]?[0-9]+' AND try_cast(field AS BIGINT) IS NOT NULL
                THEN 'integer'
            WHEN field SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
                THEN 'decimal'
            ELSE 'text' END AS class
FROM (
    SELECT line_id, unnest(fields) AS field, generate_subscripts(fields, 1)::INT AS position
    FROM ${split_lines}
    WHERE len(fields) = 28
)
JOIN (SELECT DISTINCT position, column_name, data_type FROM ${cells_of_application_test})
    USING (position)
