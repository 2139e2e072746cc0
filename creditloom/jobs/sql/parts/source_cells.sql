-- Every cell of the eight source tables.
SELECT 'application_train' AS table_name, column_name, position, data_type, text
FROM ${cells_of_application_train}
UNION ALL
SELECT 'application_test' AS table_name, column_name, position, data_type, text
FROM ${cells_of_application_test}
UNION ALL
SELECT 'bureau' AS table_name, column_name, position, data_type, text
FROM ${cells_of_bureau}
UNION ALL
SELECT 'bureau_balance' AS table_name, column_name, position, data_type, text
FROM ${cells_of_bureau_balance}
UNION ALL
SELECT 'previous_application' AS table_name, column_name, position, data_type, text
FROM ${cells_of_previous_application}
UNION ALL
SELECT 'pos_cash_balance' AS table_name, column_name, position, data_type, text
FROM ${cells_of_pos_cash_balance}
UNION ALL
SELECT 'installments_payments' AS table_name, column_name, position, data_type, text
FROM ${cells_of_installments_payments}
UNION ALL
SELECT 'credit_card_balance' AS table_name, column_name, position, data_type, text
FROM ${cells_of_credit_card_balance}
