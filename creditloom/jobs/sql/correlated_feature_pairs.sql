SELECT feature_a, feature_b, a.position AS position_a, b.position AS position_b, n, abs_corr
FROM ${feature_correlation_matrix}
JOIN ${feature_catalog} AS a ON a.feature = feature_a
JOIN ${feature_catalog} AS b ON b.feature = feature_b
WHERE round(abs_corr, 9) > 0.9
