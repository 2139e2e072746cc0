WITH ids AS (
    SELECT table_name, column_name AS key_column, text AS id, count(*) AS n,
           CASE column_name WHEN 'sk_id_curr' THEN table_name LIKE 'application%'
                WHEN 'sk_id_bureau' THEN table_name = 'bureau'
                ELSE table_name = 'previous_application' END AS is_parent
    FROM ${source_cells}
    WHERE column_name LIKE 'sk_id%'
    GROUP BY table_name, column_name, text
),
parents AS (SELECT DISTINCT key_column, id, true AS found FROM ids WHERE is_parent)
SELECT table_name AS child_table, key_column, sum(n)::BIGINT AS n_rows, count(*) AS n_keys,
       sum(if(found, 0, n))::BIGINT AS n_orphan_rows,
       count(*) - count(found) AS n_orphan_keys,
       any_value(n_parents) - count(found) AS n_childless_keys,
       max(n) AS max_rows_per_key
FROM ids
LEFT JOIN parents USING (key_column, id)
JOIN (SELECT key_column, count(*) AS n_parents FROM parents GROUP BY ALL) USING (key_column)
WHERE NOT is_parent
GROUP BY table_name, key_column
