-- Statistics over an applicant's credits in one state, or applications with one decision.
SELECT table_name, sk_id_curr, lower(segment) || '_' || name || '_' || stat AS feature,
       [section] || place AS place, value
FROM ${statistics}
JOIN (
    VALUES ('bureau', 'Active', 5), ('bureau', 'Closed', 6),
           ('previous_application', 'Approved', 5), ('previous_application', 'Refused', 6)
) AS segments(table_name, segment, section) USING (table_name, segment)
WHERE scope = 'segment' AND NOT is_indicator
