SELECT feature, block, count(*) - count(value) AS n_missing,
       count(*) FILTER (value = 'Infinity') AS n_pos_inf,
       count(*) FILTER (value = '-Infinity') AS n_neg_inf,
       count(finite) AS n_finite, min(finite) AS min_value, max(finite) AS max_value,
       avg(finite) AS mean_value, stddev_pop(finite) AS std_dev
FROM ${matrix_cells}
GROUP BY feature, block
