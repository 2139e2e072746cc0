-- Numbers, label codes and indicators as doubles. Dropped credits have only shaped the vocabulary.
WITH kept AS (
    SELECT * FROM ${raw_cells}
    WHERE table_name != 'bureau' OR child IN (SELECT sk_id_bureau FROM ${bureau_credit_ratios})
),
indicators AS (SELECT * FROM ${category_vocabulary} WHERE encoding = 'one_hot')
SELECT table_name, sk_id_curr, child, segment, column_name AS name, false AS is_indicator,
       [position, 0] AS place,
       CASE WHEN data_type = 'VARCHAR' THEN code ELSE try_cast(text AS DOUBLE) END AS value
FROM kept
ANTI JOIN indicators USING (table_name, column_name)
LEFT JOIN (SELECT table_name, column_name, value AS text, code FROM ${category_vocabulary})
    USING (table_name, column_name, text)
UNION ALL
SELECT table_name, sk_id_curr, child, segment, feature, true, [position, code],
       (text IS NOT DISTINCT FROM value)::DOUBLE
FROM kept JOIN indicators USING (table_name, column_name)
