SELECT column_name, n_credits - n_present AS n_missing, n_missing / n_credits AS missing_share,
       missing_share > 0.5 AS over_half,
       row_number() OVER (ORDER BY n_present, column_name)::INT AS missing_rank
FROM (
    SELECT column_name, count(text) AS n_present
    FROM ${cells_of_bureau}
    WHERE column_name != 'sk_id_bureau'
    GROUP BY column_name
    UNION ALL
    SELECT feature, count(value)
    FROM ${report_summaries} SEMI JOIN bureau USING (sk_id_bureau)
    GROUP BY feature
), (SELECT count(*) AS n_credits FROM bureau)
