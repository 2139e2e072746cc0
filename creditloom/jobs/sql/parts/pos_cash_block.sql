-- The store and cash loan features, before incomplete applicants are dropped.
SELECT sk_id_curr, 'pos_' || name || '_' || stat AS feature, place, value
FROM ${loan_means}
WHERE table_name = 'pos_cash_balance' AND (NOT is_indicator OR stat = 'mean')
UNION ALL
SELECT sk_id_curr, 'pos_cnt_instalment_last', [2], nullif(avg(cnt_instalment_last), 'NaN')
FROM ${pos_latest_term}
GROUP BY sk_id_curr
