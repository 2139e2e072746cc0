SELECT line_id, file_name,
       try_cast(fields[1] AS BIGINT) AS sk_id_curr,
       fields[2] AS name_contract_type,
       fields[3] AS code_gender,
       fields[4] AS flag_own_car,
       fields[5] AS flag_own_home,
       try_cast(fields[6] AS BIGINT) AS cnt_children,
       try_cast(fields[7] AS DOUBLE) AS amt_income_total,
       try_cast(fields[8] AS DOUBLE) AS amt_credit,
       try_cast(fields[9] AS DOUBLE) AS amt_annuity,
       try_cast(fields[10] AS DOUBLE) AS amt_goods_price,
       fields[11] AS name_income_type,
       fields[12] AS name_education_type,
       fields[13] AS name_family_status,
       fields[14] AS occupation_type,
       fields[15] AS organization_type,
       try_cast(fields[16] AS BIGINT) AS days_birth,
       try_cast(fields[17] AS BIGINT) AS days_employed,
       try_cast(fields[18] AS DOUBLE) AS own_car_age,
       try_cast(fields[19] AS DOUBLE) AS cnt_fam_members,
       try_cast(fields[20] AS BIGINT) AS region_rating,
       try_cast(fields[21] AS DOUBLE) AS ext_score_1,
       try_cast(fields[22] AS DOUBLE) AS ext_score_2,
       try_cast(fields[23] AS DOUBLE) AS ext_score_3,
       try_cast(fields[24] AS DOUBLE) AS home_area_avg,
       try_cast(fields[25] AS DOUBLE) AS home_area_mode,
       try_cast(fields[26] AS BIGINT) AS flag_mobile,
       try_cast(fields[27] AS BIGINT) AS flag_guarantor,
       try_cast(fields[28] AS DOUBLE) AS cnt_enquiries_year
FROM ${split_lines} ANTI JOIN ${application_csv_rejects} USING (line_id)
