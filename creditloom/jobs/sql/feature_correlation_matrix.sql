WITH known AS (
    SELECT dataset = 'train' AS is_train, sk_id_curr, position, finite AS value
    FROM ${matrix_cells}
    WHERE finite IS NOT NULL
),
shared AS (
    SELECT a.position AS position_a, b.position AS position_b, count(*) AS n,
           if(stddev_pop(a.value) > 1e-9 * (1 + abs(avg(a.value)))
                  AND stddev_pop(b.value) > 1e-9 * (1 + abs(avg(b.value))),
              least(abs(corr(a.value, b.value)), 1), NULL) AS abs_corr
    FROM known AS a JOIN known AS b USING (is_train, sk_id_curr)
    WHERE a.position < b.position
    GROUP BY a.position, b.position
)
SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(n, 0) AS n, abs_corr
FROM ${feature_catalog} AS a
JOIN ${feature_catalog} AS b ON a.position < b.position
LEFT JOIN shared ON position_a = a.position AND position_b = b.position
