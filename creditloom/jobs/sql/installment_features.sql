SELECT sk_id_curr, nullif(avg(nullif(COLUMNS('^ins_.*')::DOUBLE, 'NaN')), 'NaN') AS "\0_mean"
FROM (
    SELECT sk_id_curr,
           max(num_instalment_number) AS ins_num_instalment_number_max,
           avg(num_instalment_number) AS ins_num_instalment_number_mean,
           avg(days_inadvance) AS ins_days_inadvance_mean,
           max(num_instalment_version) AS ins_num_instalment_version_max,
           min(num_instalment_version) AS ins_num_instalment_version_min,
           avg(amt_instalment) AS ins_amt_instalment_mean,
           avg(amt_payment) AS ins_amt_payment_mean,
           max(amt_gap) AS ins_amt_gap_max,
           min(amt_gap) AS ins_amt_gap_min,
           avg(amt_gap) AS ins_amt_gap_mean
    FROM (
        SELECT *, nullif(days_instalment - days_entry_payment, 'NaN') AS days_inadvance,
               nullif(amt_instalment - amt_payment, 'NaN') AS amt_gap
        FROM ${installments_payments}
    )
    GROUP BY sk_id_prev, sk_id_curr
)
GROUP BY sk_id_curr
