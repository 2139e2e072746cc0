-- The six statistics of every encoded column per child, per applicant and per segment.
SELECT * EXCLUDE (place, stat_no, stats),
       ['min', 'max', 'mean', 'median', 'sum', 'size'][stat_no] AS stat,
       place || [stat_no] AS place,
       nullif(stats[stat_no], 'NaN') AS value
FROM (
    SELECT table_name, sk_id_curr, child, segment, name, is_indicator, place,
           CASE grouping(child, segment) WHEN 1 THEN 'child' WHEN 2 THEN 'segment'
                ELSE 'applicant' END AS scope,
           [min(value), max(value), avg(value),
            (quantile_disc(value, 0.5) - quantile_disc(-value, 0.5)) / 2,
            coalesce(sum(value), 0), count(*)] AS stats
    FROM ${encoded_cells}
    WHERE table_name != 'application'
    GROUP BY table_name, sk_id_curr, name, is_indicator, place,
             GROUPING SETS ((child), (segment), ())
), generate_series(1, 6) AS numbers(stat_no)
