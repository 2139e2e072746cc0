-- The cells that become features, with the applicant, child and segment they belong to.
SELECT *
FROM (
    SELECT 'application' AS table_name, sk_id_curr, NULL::BIGINT AS child, dataset AS segment,
           column_name, position, data_type, text
    FROM ${cells_of_application_clean}
    UNION ALL
    SELECT 'bureau', sk_id_curr, sk_id_bureau, credit_active,
           column_name, position, data_type, text
    FROM ${cells_of_bureau_derived}
    UNION ALL
    SELECT 'bureau_balance', NULL, sk_id_bureau, NULL, column_name, position, data_type, text
    FROM ${cells_of_bureau_balance}
    UNION ALL
    SELECT 'previous_application', sk_id_curr, sk_id_prev, name_contract_status,
           column_name, position, data_type, text
    FROM ${cells_of_previous_clean}
    UNION ALL
    SELECT 'pos_cash_balance', sk_id_curr, sk_id_prev, NULL,
           column_name, position, data_type, text
    FROM ${cells_of_pos_derived}
    UNION ALL
    SELECT 'credit_card_balance', sk_id_curr, sk_id_prev, NULL,
           column_name, position, data_type, text
    FROM ${cells_of_card_derived}
)
WHERE column_name NOT IN ('dataset', 'target', 'sk_id_curr', 'sk_id_prev', 'sk_id_bureau')
