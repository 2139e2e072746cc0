SELECT table_name, column_name, position,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            ELSE lower(data_type) END AS data_type,
       count(*) AS n_rows,
       (count(*) OVER (PARTITION BY table_name))::INT AS n_columns,
       count(text) AS n_present,
       n_rows - n_present AS n_missing,
       row_number() OVER (PARTITION BY table_name ORDER BY count(text), position)::INT
           AS missing_rank
FROM ${source_cells}
GROUP BY table_name, column_name, position, data_type
