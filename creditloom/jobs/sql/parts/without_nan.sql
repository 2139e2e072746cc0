-- A table with NaN as null.
SELECT CASE WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan' THEN NULL
            ELSE COLUMNS(*) END AS "\0"
FROM ${table}
