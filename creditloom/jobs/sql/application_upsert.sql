SELECT * EXCLUDE (file_name, n_versions),
       if(sk_id_curr IN (SELECT sk_id_curr FROM application_test), 'updated', 'inserted')
           AS change_kind
FROM ${stream_application_intake}
UNION ALL
SELECT *, NULL, 'untouched'
FROM ${application_test} ANTI JOIN ${application_csv_ingest} USING (sk_id_curr)
