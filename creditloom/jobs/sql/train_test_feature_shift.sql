SELECT * EXCLUDE (spread),
       if(spread > 1e-9 * (1 + abs(train_mean)), (test_mean - train_mean) / spread, NULL)
           AS mean_shift
FROM (
    SELECT feature,
           avg((finite IS NULL)::INT) FILTER (dataset = 'train') AS train_missing_share,
           avg((finite IS NULL)::INT) FILTER (dataset = 'test') AS test_missing_share,
           avg(finite) FILTER (dataset = 'train') AS train_mean,
           avg(finite) FILTER (dataset = 'test') AS test_mean,
           stddev_pop(finite) FILTER (dataset = 'train') AS spread
    FROM ${matrix_cells}
    GROUP BY feature
)
