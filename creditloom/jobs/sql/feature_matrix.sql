SELECT * FROM ${application_features}
UNION ALL
SELECT dataset, sk_id_curr, target, feature, value
FROM ${application_clean} JOIN ${history_blocks} USING (sk_id_curr)
WHERE value IS NOT NULL
