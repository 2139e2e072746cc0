SELECT sk_id_prev, sk_id_curr, cnt_instalment AS cnt_instalment_last,
       if(cnt_instalment IS NULL, NULL, months_balance) AS term_month,
       max(months_balance) OVER loan AS last_month
FROM ${pos_cash_balance}
WINDOW loan AS (PARTITION BY sk_id_prev, sk_id_curr)
QUALIFY row_number() OVER (
    loan ORDER BY cnt_instalment IS NULL, months_balance DESC NULLS FIRST, cnt_instalment DESC
) = 1
