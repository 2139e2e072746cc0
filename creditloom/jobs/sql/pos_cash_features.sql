SELECT * EXCLUDE (place)
FROM ${pos_cash_block}
QUALIFY bool_and(value IS NOT NULL) OVER (PARTITION BY sk_id_curr)
