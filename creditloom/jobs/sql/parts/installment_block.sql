-- The payment features, nulls included.
SELECT sk_id_curr, column_name AS feature, [position] AS place, text::DOUBLE AS value
FROM ${cells_of_installment_features}
WHERE column_name != 'sk_id_curr'
