SELECT feature, position, count(feature_a) AS n_earlier_partners,
       min_by(feature_a, position_a) AS first_partner, n_earlier_partners > 0 AS dropped
FROM ${feature_catalog} LEFT JOIN ${correlated_feature_pairs} ON feature = feature_b
GROUP BY feature, position
