-- The outside-credit features, nulls included.
SELECT sk_id_curr, 'bur_' || name || '_' || stat AS feature,
       [if(is_indicator, 4, 0)] || place AS place, value
FROM ${statistics}
WHERE table_name = 'bureau' AND scope = 'applicant'
  AND (NOT is_indicator OR stat IN ('mean', 'sum'))
UNION ALL
SELECT * FROM ${report_features}
UNION ALL
SELECT * EXCLUDE (table_name) FROM ${segment_statistics} WHERE table_name = 'bureau'
