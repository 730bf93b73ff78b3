SELECT appointment_id, appointment_src, patient_src, doctor_src, reason, status, appointment_date
FROM dim_appointment
