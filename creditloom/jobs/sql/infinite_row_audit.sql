WITH cells AS (
    SELECT 'bureau' AS table_name, column_name, data_type, text,
           'inf' IN [UNPACK(if(typeof(COLUMNS(*)) = 'DOUBLE', COLUMNS(*)::VARCHAR, ''))] AS affected
    FROM ${cells_of_bureau_derived}
    UNION ALL
    SELECT 'previous_application', column_name, data_type, text,
           'inf' IN [UNPACK(if(typeof(COLUMNS(*)) = 'DOUBLE', COLUMNS(*)::VARCHAR, ''))]
    FROM ${cells_of_previous_clean}
    UNION ALL
    SELECT 'credit_card_balance', column_name, data_type, text,
           'inf' IN [UNPACK(if(typeof(COLUMNS(*)) = 'DOUBLE', COLUMNS(*)::VARCHAR, ''))]
    FROM ${cells_of_card_derived}
)
SELECT table_name, column_name,
       count(*) FILTER (affected) AS n_affected_rows,
       count(text) FILTER (affected) AS n_present,
       count(*) FILTER (data_type = 'DOUBLE' AND text = 'inf') AS n_pos_inf,
       count(*) FILTER (data_type = 'DOUBLE' AND text = '-inf') AS n_neg_inf
FROM cells
GROUP BY table_name, column_name
