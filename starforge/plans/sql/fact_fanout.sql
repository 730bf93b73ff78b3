SELECT 'billing' AS source_table, billing_src AS src_id, count(*) AS fact_rows,
       count(DISTINCT patient_id) AS patient_matches, count(DISTINCT doctor_id) AS doctor_matches
FROM fact_billing GROUP BY billing_src HAVING count(*) >= 2
UNION ALL
SELECT 'appointmentfeedback', feedback_src, count(*), count(DISTINCT patient_id), count(DISTINCT doctor_id)
FROM fact_satisfaction GROUP BY feedback_src HAVING count(*) >= 2
