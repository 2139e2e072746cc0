-- The AUC by the rank-sum formula, in which tied scores share their mean rank.
SELECT score_name, count(*) - count(score) AS n_missing,
       count(score) FILTER (target = 1) AS n_default,
       count(score) FILTER (target = 0) AS n_repaid,
       (avg(mean_rank) FILTER (target = 1 AND score IS NOT NULL) - (n_default + 1) / 2)
           / nullif(n_repaid, 0) AS auc
FROM (
    SELECT *, (rank() OVER ordered + count(*) OVER ordered) / 2 AS mean_rank
    FROM ${outside_scores}
    WINDOW ordered AS (PARTITION BY score_name ORDER BY score NULLS LAST)
)
GROUP BY score_name
