SELECT sk_id_curr, len(scores)::INT AS n_scores, list_avg(scores) AS target
FROM (
    SELECT *, [s FOR s IN [ext_score_1, ext_score_2, ext_score_3] IF s BETWEEN 0 AND 1] AS scores
    FROM ${application_test}
)
