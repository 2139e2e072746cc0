-- Each applicant's mean over loans of the statistics per loan.
SELECT table_name, sk_id_curr, name, stat, is_indicator,
       [(NOT is_indicator)::INT] || place AS place, nullif(avg(value), 'NaN') AS value
FROM ${statistics}
WHERE scope = 'child'
GROUP BY ALL
