WITH cells AS (
    SELECT l_orderkey, column_name, data_type, text
    FROM ${cells_of_lineitem}
    WHERE column_name NOT LIKE '%key' AND data_type NOT LIKE 'TIMESTAMP%'
),
vocabulary AS (
    SELECT column_name, list_sort(list_distinct(list(text))) AS known,
           count(DISTINCT [text]) > 2 AS one_hot
    FROM cells
    WHERE data_type = 'VARCHAR'
    GROUP BY column_name
),
encoded AS (
    SELECT l_orderkey, column_name AS name, false AS is_indicator,
           if(known IS NULL, try_cast(text AS DOUBLE), list_position(known, text) - 1) AS value
    FROM cells LEFT JOIN vocabulary USING (column_name)
    WHERE one_hot IS NOT TRUE
    UNION ALL
    SELECT l_orderkey, column_name || '_' || unnest(known), true,
           (text IS NOT DISTINCT FROM unnest(known))::DOUBLE
    FROM cells JOIN vocabulary USING (column_name)
    WHERE one_hot
),
per_order AS (
    SELECT l_orderkey, name, is_indicator,
           unnest(['min', 'max', 'mean', 'median', 'sum', 'size']) AS stat,
           unnest([min(value), max(value), avg(value), median(value),
                   coalesce(sum(value), 0), count(*)]) AS result
    FROM encoded
    GROUP BY l_orderkey, name, is_indicator
)
SELECT o_custkey, 'line_' || name || '_' || stat AS feature,
       nullif(avg(nullif(result, 'NaN')), 'NaN') AS value
FROM per_order JOIN orders ON l_orderkey = o_orderkey
WHERE o_custkey IS NOT NULL AND (stat = 'mean' OR NOT is_indicator)
GROUP BY o_custkey, name, stat
HAVING value IS NOT NULL
