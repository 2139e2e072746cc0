SELECT dataset,
       coalesce('bureau' IN blocks, false) AS has_bureau,
       coalesce('previous' IN blocks, false) AS has_previous,
       coalesce('pos_cash' IN blocks, false) AS has_pos_cash,
       coalesce('installment' IN blocks, false) AS has_installment,
       coalesce('credit_card' IN blocks, false) AS has_credit_card,
       count(*) AS n_applicants, sum(target)::BIGINT AS n_default, avg(target) AS default_rate
FROM ${application_clean}
LEFT JOIN (SELECT sk_id_curr, list(DISTINCT block) AS blocks FROM ${history_blocks} GROUP BY ALL)
    USING (sk_id_curr)
GROUP BY ALL
