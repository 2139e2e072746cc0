SELECT sk_id_prev, sk_id_curr, months_balance, COLUMNS('^once_|_ratio'),
       amt_recivable_diff, sk_dpd_low_loan
FROM ${card_derived}
