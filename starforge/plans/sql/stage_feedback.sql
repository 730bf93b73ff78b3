SELECT feedbackid AS src_ord, patientfullname AS patient_fullname, doctorfullname AS doctor_fullname,
       appointmentdate AS appointment_date, rating, comments, feedbackdate AS feedback_date,
       TIMESTAMP '2026-06-15 12:00:00' AS last_modified
FROM appointmentfeedback
