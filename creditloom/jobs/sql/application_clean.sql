SELECT 'train' AS dataset, * REPLACE (nullif(days_employed, 365243) AS days_employed)
FROM ${application_train}
WHERE code_gender IS DISTINCT FROM 'XNA'
  AND name_family_status IS DISTINCT FROM 'UNKNOWN'
  AND amt_income_total IS DISTINCT FROM 117000000
  AND cnt_children IS DISTINCT FROM 19
  AND (flag_own_car IS DISTINCT FROM 'Y' OR own_car_age IS NOT NULL)
UNION ALL BY NAME
SELECT 'test' AS dataset,
       * REPLACE (nullif(days_employed, 365243) AS days_employed,
                  nullif(cnt_children, 20) AS cnt_children)
FROM ${application_test}
