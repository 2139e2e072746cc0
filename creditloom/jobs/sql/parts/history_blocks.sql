-- The five history blocks, nulls included.
SELECT 'bureau' AS block, * FROM ${bureau_block}
UNION ALL SELECT 'previous', * FROM ${previous_block}
UNION ALL SELECT 'pos_cash', * FROM ${pos_cash_block}
          SEMI JOIN ${pos_cash_features} USING (sk_id_curr)
UNION ALL SELECT 'installment', * FROM ${installment_block}
UNION ALL SELECT 'credit_card', * FROM ${credit_card_block}
