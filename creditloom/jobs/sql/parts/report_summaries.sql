-- Per outside credit: the statistics of its monthly reports, nulls included.
SELECT child AS sk_id_bureau, name || '_' || stat AS feature,
       [CASE WHEN NOT is_indicator THEN 3 WHEN stat = 'mean' THEN 1 ELSE 2 END] || place AS place,
       value
FROM ${statistics}
WHERE table_name = 'bureau_balance' AND scope = 'child'
  AND (name = 'months_balance' OR is_indicator AND stat IN ('mean', 'sum'))
