-- The shape and the number of non-null values of each block and of the matrix.
SELECT block AS stage, count(DISTINCT (dataset, sk_id_curr)) AS n_rows,
       count(DISTINCT feature)::INT AS n_features, count(value) AS n_values
FROM (
    SELECT 'application' AS block, * FROM ${application_block}
    UNION ALL BY NAME SELECT * FROM ${history_blocks}
    UNION ALL BY NAME SELECT * REPLACE ('matrix' AS block) FROM ${matrix_cells}
)
GROUP BY block
