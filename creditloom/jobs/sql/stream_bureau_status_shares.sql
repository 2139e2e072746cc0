SELECT sk_id_curr, status, count(*) AS n_reports, count(DISTINCT sk_id_bureau) AS n_credits,
       sum(weight) AS mean_share
FROM (
    SELECT sk_id_curr, sk_id_bureau, status,
           1 / count(*) OVER (PARTITION BY sk_id_bureau)
             / count(DISTINCT sk_id_bureau) OVER (PARTITION BY sk_id_curr) AS weight
    FROM bureau_balance JOIN bureau USING (sk_id_bureau)
)
WHERE status IS NOT NULL
GROUP BY sk_id_curr, status
