SELECT DISTINCT score_name, score AS cutoff,
       (sum(target) OVER at_least)::BIGINT AS n_default_refused,
       (sum(1 - target) OVER at_least)::BIGINT AS n_repaid_refused,
       n_default_refused / nullif(sum(target) OVER scored, 0) AS true_positive_rate,
       n_repaid_refused / nullif(sum(1 - target) OVER scored, 0) AS false_positive_rate
FROM ${outside_scores}
WHERE score IS NOT NULL
WINDOW scored AS (PARTITION BY score_name),
       at_least AS (PARTITION BY score_name ORDER BY score DESC)
