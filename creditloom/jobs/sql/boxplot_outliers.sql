SELECT column_name, sk_id_curr, target, value, if(value < low, 'low', 'high') AS side,
       if(value < low, low - value, value - high) AS distance,
       row_number() OVER (PARTITION BY column_name, target ORDER BY distance DESC, sk_id_curr)
           AS outlier_rank
FROM ${boxplot_values}
WHERE value < low OR value > high
