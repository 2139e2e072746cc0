-- All outside credits with their derived columns.
SELECT *,
       nullif(days_enddate_fact - days_credit_enddate, 'NaN') AS days_inadvance,
       nullif(days_credit_enddate - days_credit, 'NaN') AS credit_duration,
       nullif(amt_credit_sum_debt / amt_credit_sum, 'NaN') AS debt_precentage,
       nullif(amt_credit_sum - amt_credit_sum_debt, 'NaN') AS amt_credit_diff,
       nullif(amt_annuity / amt_credit_sum, 'NaN') AS month_credit_repay_ratio,
       days_credit_update - days_credit AS days_credit_new,
       nullif(amt_credit_max_overdue / amt_credit_sum, 'NaN') AS amt_credit_overdue_ratio
FROM ${bureau}
