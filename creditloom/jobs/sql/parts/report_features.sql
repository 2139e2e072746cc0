-- Per applicant: statistics of the report summaries of the kept credits, nulls included.
SELECT sk_id_curr, 'bur_' || feature || '_' || ['mean', 'sum', 'max', 'min'][stat_no] AS feature,
       place || [stat_no] AS place, stats[stat_no] AS value
FROM (
    SELECT sk_id_curr, feature, place,
           [avg(value), coalesce(sum(value), 0), max(value), min(value)] AS stats
    FROM (
        SELECT sk_id_curr, sk_id_bureau, feature, place
        FROM ${bureau_credit_ratios}, (SELECT DISTINCT feature, place FROM ${report_summaries})
    )
    LEFT JOIN ${report_summaries} USING (sk_id_bureau, feature, place)
    GROUP BY sk_id_curr, feature, place
), generate_series(1, 4) AS numbers(stat_no)
WHERE stat_no = 1 OR place[1] = 2
