-- The credit card features, nulls included.
SELECT sk_id_curr, 'ccb_' || name || '_' || stat AS feature, place, value
FROM ${loan_means}
WHERE table_name = 'credit_card_balance' AND (NOT is_indicator OR stat = 'mean')
