SELECT satisfaction_id, feedback_src, patient_src, doctor_src, appointment_src, rating, comments,
       feedback_date, feedback_datetime
FROM fact_satisfaction
