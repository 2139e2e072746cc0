-- The features of earlier applications, nulls included.
SELECT sk_id_curr, 'prev_' || name || '_' || stat AS feature, place, value
FROM ${loan_means}
WHERE table_name = 'previous_application' AND (NOT is_indicator OR stat IN ('mean', 'sum'))
UNION ALL
SELECT * EXCLUDE (table_name) FROM ${segment_statistics} WHERE table_name = 'previous_application'
