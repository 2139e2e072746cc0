WITH verdicts AS (
    SELECT 'application_train' AS table_name,
           [code_gender = 'XNA', name_family_status = 'UNKNOWN', amt_income_total = 117000000,
            cnt_children = 19, flag_own_car = 'Y' AND own_car_age IS NULL] AS matches
    FROM ${application_train}
    UNION ALL
    SELECT 'previous_application',
           [product_combination IS NULL, amt_credit IS NULL,
            sk_id_prev IN (SELECT sk_id_prev FROM previous_outliers)]
    FROM ${previous_application}
    UNION ALL
    SELECT 'bureau',
           [amt_credit_overdue_ratio = 'Infinity', isinf(debt_precentage),
            month_credit_repay_ratio = 'Infinity']
    FROM ${bureau_derived}
)
SELECT table_name, step,
       count(*) FILTER (first_match >= step) AS n_in,
       count(*) FILTER (first_match = step) AS n_dropped,
       count(*) FILTER (first_match > step) AS n_out,
       count(*) FILTER (matches[step]) AS n_matching
FROM (
    SELECT *, coalesce(list_position(matches, true), len(matches) + 1) AS first_match,
           generate_subscripts(matches, 1)::INT AS step
    FROM verdicts
)
GROUP BY ALL
