SELECT position, column_name,
       count(*) FILTER (class = 'missing') AS n_missing,
       count(*) FILTER (class = 'integer') AS n_integer,
       count(*) FILTER (class = 'decimal') AS n_decimal,
       count(*) FILTER (class = 'text') AS n_text,
       CASE WHEN n_text > 0 THEN 'string' WHEN n_integer = count(*) THEN 'bigint'
            ELSE 'double' END AS inferred_type
FROM ${line_fields}
GROUP BY position, column_name
