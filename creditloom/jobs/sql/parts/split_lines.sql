-- The application lines that are not skipped; fields is null if the quotes are broken.
SELECT * EXCLUDE (record),
       CASE WHEN regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
           if(field IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, field)
           FOR field IN [
               if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw)
               FOR raw IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ]
       ] END AS fields
FROM (SELECT *, regexp_replace(line_text, '\r\z', '') AS record FROM application_csv)
WHERE line_no != 1 AND record != ''
