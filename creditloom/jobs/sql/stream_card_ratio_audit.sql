SELECT months_balance, column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing,
       count(*) FILTER (value = 'Infinity') AS n_pos_inf,
       count(*) FILTER (value = '-Infinity') AS n_neg_inf,
       min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value
FROM (SELECT *, text::DOUBLE AS value FROM ${cells_of_card_month_ratios})
WHERE months_balance IS NOT NULL AND position > 3
GROUP BY months_balance, column_name
