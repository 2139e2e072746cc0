-- The finite values behind the box plots, each with its group's quartiles and fences.
SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
FROM (
    SELECT column_name, sk_id_curr, target, try_cast(text AS DOUBLE) AS value,
           quantile_cont(value, 0.25) OVER box AS q1,
           quantile_cont(value, 0.5) OVER box AS median,
           quantile_cont(value, 0.75) OVER box AS q3
    FROM ${cells_of_application_train}
    WHERE code_gender IS DISTINCT FROM 'XNA' AND name_family_status IS DISTINCT FROM 'UNKNOWN'
      AND (column_name = 'amt_income_total'
           OR column_name IN ('days_employed', 'cnt_children')
              AND amt_income_total IS DISTINCT FROM 117000000)
      AND isfinite(value)
    WINDOW box AS (PARTITION BY column_name, target)
)
