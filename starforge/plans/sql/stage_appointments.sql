SELECT appointmentid AS src_ord, appointmentid AS appointment_id, doctorfullname AS doctor_fullname,
       patientfullname AS patient_fullname, patientbirthdate AS patient_birthdate,
       appointmentdate AS appointment_date, reason, status, TIMESTAMP '2026-06-15 12:00:00' AS last_modified
FROM appointments
