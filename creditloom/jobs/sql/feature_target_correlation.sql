SELECT feature, count(finite) AS n,
       if(stddev_pop(finite) > 1e-9 * (1 + abs(avg(finite))),
          nullif(corr(finite, target), 'NaN'), NULL) AS correlation,
       avg(finite) FILTER (target = 1) AS mean_default,
       avg(finite) FILTER (target = 0) AS mean_repaid
FROM ${matrix_cells}
WHERE dataset = 'train'
GROUP BY feature
