SELECT billing_id, billing_src, patient_src, doctor_src, amount, billing_date, status, billing_datetime,
       appointment_src
FROM fact_billing
