-- Every applicant with every feature; finite is the value unless it is infinite.
SELECT *, if(isfinite(value), value, NULL) AS finite
FROM (
    SELECT dataset, sk_id_curr, target, features.*
    FROM ${application_clean}, ${feature_catalog} AS features
)
LEFT JOIN (SELECT * EXCLUDE (target) FROM ${feature_matrix}) USING (dataset, sk_id_curr, feature)
