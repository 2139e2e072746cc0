SELECT feature, count(*) - count(value) AS n_missing,
       row_number() OVER (ORDER BY count(value), feature)::INT AS missing_rank
FROM ${bureau_block}
WHERE starts_with(feature, 'bur_')
GROUP BY feature
QUALIFY missing_rank <= 50
