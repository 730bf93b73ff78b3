SELECT 'allowed_specialties' AS table_name, count(*) AS row_count FROM allowed
UNION ALL SELECT 'dim_specialty', count(*) FROM dim_specialty
UNION ALL SELECT 'dim_doctor', count(*) FROM dim_doctor
UNION ALL SELECT 'dim_patient', count(*) FROM dim_patient
UNION ALL SELECT 'dim_insurance', count(*) FROM dim_insurance
UNION ALL SELECT 'dim_datetime', count(*) FROM dim_datetime
UNION ALL SELECT 'dim_appointment', count(*) FROM dim_appointment
UNION ALL SELECT 'fact_billing', count(*) FROM fact_billing
UNION ALL SELECT 'fact_satisfaction', count(*) FROM fact_satisfaction
