SELECT *
FROM ${bureau_derived}
WHERE isinf(debt_precentage) IS NOT TRUE
  AND month_credit_repay_ratio IS DISTINCT FROM 'Infinity'
  AND amt_credit_overdue_ratio IS DISTINCT FROM 'Infinity'
