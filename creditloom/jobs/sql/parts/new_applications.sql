-- Each applicant's newest accepted line, cleaned like a test row.
SELECT * EXCLUDE (line_id, file_name, n_versions)
       REPLACE (nullif(days_employed, 365243) AS days_employed,
                nullif(cnt_children, 20) AS cnt_children)
FROM ${stream_application_intake}
