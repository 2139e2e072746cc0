-- The control figures of the source tables, once they have been through CSV files.
SELECT table_name, column_name, count(*) AS n_rows, count(text) AS n_present,
       count(DISTINCT number) + count(DISTINCT text) FILTER (is_text) AS n_distinct,
       if(is_text, coalesce(sum(length(text)), 0), NULL)::BIGINT AS n_chars,
       min(number) AS min_value, max(number) AS max_value
FROM (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text,
           if(is_text, NULL, try_cast(text AS DOUBLE)) AS number,
           if(text IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, text)
               AS text
    FROM ${source_cells}
)
GROUP BY table_name, column_name, is_text
