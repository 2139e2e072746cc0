-- The application features, nulls included; place orders the features of a block.
SELECT dataset, sk_id_curr, target, name AS feature, [is_indicator::INT] || place AS place, value
FROM (SELECT *, segment AS dataset FROM ${encoded_cells} WHERE table_name = 'application')
JOIN ${application_clean} USING (dataset, sk_id_curr)
