-- All card statements with their derived columns.
SELECT *,
       nullif(amt_balance / amt_credit_limit_actual, 'NaN') AS amt_balance_ratio,
       nullif(amt_drawings_atm_current / cnt_drawings_atm_current, 'NaN')
           AS once_drawings_atm_current,
       nullif(amt_drawings_current / cnt_drawings_current, 'NaN')
           AS once_drawings_current,
       nullif(amt_drawings_other_current / cnt_drawings_other_current, 'NaN')
           AS once_drawings_other_current,
       nullif(amt_drawings_pos_current / cnt_drawings_pos_current, 'NaN')
           AS once_drawings_pos_current,
       nullif(amt_drawings_atm_current / amt_drawings_current, 'NaN')
           AS amt_drawings_atm_current_ratio,
       nullif(amt_drawings_other_current / amt_drawings_current, 'NaN')
           AS amt_drawings_other_current_ratio,
       nullif(amt_drawings_pos_current / amt_drawings_current, 'NaN')
           AS amt_drawings_pos_current_ratio,
       nullif(cnt_drawings_atm_current / cnt_drawings_current, 'NaN')
           AS cnt_drawings_atm_current_ratio,
       nullif(cnt_drawings_other_current / cnt_drawings_current, 'NaN')
           AS cnt_drawings_other_current_ratio,
       nullif(cnt_drawings_pos_current / cnt_drawings_current, 'NaN')
           AS cnt_drawings_pos_current_ratio,
       nullif(amt_recivable - amt_total_receivable, 'NaN') AS amt_recivable_diff,
       sk_dpd - sk_dpd_def AS sk_dpd_low_loan
FROM ${credit_card_balance}
