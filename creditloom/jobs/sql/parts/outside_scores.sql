-- One row per raw training application and outside score.
SELECT coalesce(organization_type, 'XNA') AS segment, column_name AS score_name, target,
       try_cast(text AS DOUBLE) AS score
FROM ${cells_of_application_train}
WHERE column_name IN ('ext_score_1', 'ext_score_2', 'ext_score_3')
