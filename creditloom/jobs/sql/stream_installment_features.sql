SELECT *
FROM ${installment_features}
JOIN (
    SELECT sk_id_curr, count(DISTINCT sk_id_prev) AS n_loans, count(*) AS n_payments
    FROM installments_payments
    GROUP BY sk_id_curr
) USING (sk_id_curr)
