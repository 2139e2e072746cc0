SELECT column_name, target, count(*) AS n, q1, median, q3,
       min(value) FILTER (value >= low) AS whisker_low,
       max(value) FILTER (value <= high) AS whisker_high,
       count(*) FILTER (value < low OR value > high) AS n_outliers
FROM ${boxplot_values}
GROUP BY ALL
