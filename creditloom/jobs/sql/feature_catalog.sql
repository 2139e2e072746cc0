SELECT feature, block,
       row_number() OVER (
           ORDER BY list_position(
               ['application', 'bureau', 'previous', 'pos_cash', 'installment', 'credit_card'],
               block
           ), place
       )::INT AS position
FROM (
    SELECT 'application' AS block, feature, place FROM ${application_block}
    UNION
    SELECT block, feature, place FROM ${history_blocks}
)
