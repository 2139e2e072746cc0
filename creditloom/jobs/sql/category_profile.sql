SELECT column_name, text AS value,
       count(*) FILTER (dataset = 'train') AS n_train,
       count(*) FILTER (dataset = 'test') AS n_test,
       if(min(dataset) = max(dataset), min(dataset), 'both') AS seen_in,
       count(*) FILTER (target = 1) AS n_default,
       avg(target) AS default_rate
FROM ${cells_of_application_clean}
WHERE data_type = 'VARCHAR' AND column_name != 'dataset' AND text IS NOT NULL
GROUP BY column_name, text
