SELECT * EXCLUDE (line_id, file_name), line_id, file_name, count(*) OVER applicant AS n_versions
FROM ${application_csv_ingest}
WINDOW applicant AS (PARTITION BY sk_id_curr)
QUALIFY line_id = max(line_id) OVER applicant
