SELECT 'stg_doctor' AS staging_table, count(*) AS rows_before, 0 AS rows_after FROM dedup_doctor
UNION ALL SELECT 'stg_patient', count(*), 0 FROM dim_patient
UNION ALL SELECT 'stg_billing', count(*), 0 FROM stg_billing
UNION ALL SELECT 'stg_appointment', count(*), 0 FROM appointments
UNION ALL SELECT 'stg_insurance', count(*), 0 FROM insurancedetails
UNION ALL SELECT 'stg_feedback', count(*), 0 FROM appointmentfeedback
