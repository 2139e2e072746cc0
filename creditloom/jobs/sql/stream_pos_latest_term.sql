SELECT sk_id_curr, count(*) AS n_loans, count(cnt_instalment_last) AS n_loans_with_term,
       nullif(avg(cnt_instalment_last), 'NaN') AS pos_cnt_instalment_last
FROM ${pos_latest_term}
GROUP BY sk_id_curr
