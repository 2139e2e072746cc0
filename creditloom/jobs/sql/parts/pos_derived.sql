-- All store and cash loan balances with their derived columns.
SELECT *,
       sk_dpd - sk_dpd_def AS dpd_min_dpddef,
       months_balance + cnt_instalment AS months_plus_cnt,
       months_balance + cnt_instalment_future AS months_plus_cntfut
FROM ${pos_cash_balance}
