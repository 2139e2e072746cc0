WITH RECURSIVE links AS (
    SELECT position_a AS a, position_b AS b FROM ${correlated_feature_pairs}
    UNION ALL
    SELECT position_b, position_a FROM ${correlated_feature_pairs}
),
reached(origin, origin_name, position) AS (
    SELECT position, feature, position FROM ${prune_correlated_features} WHERE NOT dropped
    UNION
    SELECT origin, origin_name, b FROM reached JOIN links ON position = a
)
SELECT feature, leader, count(*) OVER same_leader AS group_size,
       count(*) FILTER (NOT dropped) OVER same_leader AS n_kept
FROM ${prune_correlated_features}
JOIN (SELECT position, min_by(origin_name, origin) AS leader FROM reached GROUP BY position)
    USING (position)
WINDOW same_leader AS (PARTITION BY leader)
