SELECT block, feature, count(*) AS n_rows, count(*) - count(value) AS n_missing
FROM (
    SELECT 'pos_cash' AS block, * FROM ${pos_cash_block}
    UNION ALL
    SELECT 'installment', * FROM ${installment_block}
)
GROUP BY block, feature
