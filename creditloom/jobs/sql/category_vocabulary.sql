SELECT *, if(encoding = 'label', column_name, column_name || '_' || value) AS feature
FROM (
    SELECT table_name, column_name, text AS value, count(*) AS n_rows,
           (row_number() OVER (of_column ORDER BY text NULLS LAST) - 1)::INT AS code,
           if(count(*) OVER of_column <= 2, 'label', 'one_hot') AS encoding
    FROM ${raw_cells}
    WHERE data_type = 'VARCHAR'
    GROUP BY table_name, column_name, text
    WINDOW of_column AS (PARTITION BY table_name, column_name)
)
WHERE value IS NOT NULL
