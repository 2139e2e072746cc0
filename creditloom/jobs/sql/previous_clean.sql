SELECT *,
       nullif(days_first_due - days_first_drawing, 'NaN') AS days_first_overdue,
       nullif(days_last_due - days_first_due, 'NaN') AS days_payment_period,
       nullif(days_termination - days_last_due, 'NaN') AS days_expect_last_due_gap,
       nullif(amt_application - amt_credit, 'NaN') AS amt_credit_diff,
       if(isinf(amt_credit / amt_application), 0, nullif(amt_credit / amt_application, 'NaN'))
           AS amt_credit_ratio,
       nullif(amt_application - amt_down_payment, 'NaN') AS amt_down_payment_diff,
       nullif(amt_down_payment / amt_application, 'NaN') AS amt_down_payment_ratio
FROM (
    SELECT * REPLACE (
        coalesce(name_type_suite, 'XNA') AS name_type_suite,
        coalesce(nflag_insured_on_approval, 0) AS nflag_insured_on_approval,
        coalesce(amt_down_payment, 0) AS amt_down_payment,
        coalesce(amt_annuity, 0) AS amt_annuity,
        coalesce(amt_goods_price, 0) AS amt_goods_price,
        nullif(days_first_drawing, 365243) AS days_first_drawing,
        nullif(days_first_due, 365243) AS days_first_due,
        nullif(days_last_due_1st_version, 365243) AS days_last_due_1st_version,
        nullif(days_last_due, 365243) AS days_last_due,
        nullif(days_termination, 365243) AS days_termination
    )
    FROM ${previous_application}
    ANTI JOIN previous_outliers USING (sk_id_prev)
    WHERE product_combination IS NOT NULL AND amt_credit IS NOT NULL
)
