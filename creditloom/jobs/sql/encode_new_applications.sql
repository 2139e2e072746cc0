SELECT sk_id_curr, column_name AS feature, try_cast(text AS DOUBLE) AS value
FROM ${cells_of_new_applications}
WHERE data_type != 'VARCHAR' AND column_name != 'sk_id_curr'
UNION ALL
SELECT sk_id_curr, feature,
       max(if(encoding = 'label', if(text = value, code, NULL), if(text = value, 1, 0)))
FROM ${cells_of_new_applications} JOIN ${category_vocabulary} USING (column_name)
WHERE table_name = 'application'
GROUP BY sk_id_curr, feature
