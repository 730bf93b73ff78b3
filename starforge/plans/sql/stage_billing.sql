SELECT billid AS src_ord, patientfullname AS patient_fullname, patientbirthdate AS patient_birthdate,
       doctorfullname AS doctor_fullname, appointmentdate AS appointment_date, amount,
       billingdate AS billing_date, status, CAST(NULL AS BIGINT) AS appointment_id,
       TIMESTAMP '2026-06-15 12:00:00' AS last_modified
FROM billing
