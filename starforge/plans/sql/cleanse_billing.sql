SELECT billid AS src_ord, patientfullname AS patient_fullname, patientbirthdate AS patient_birthdate,
       doctorfullname AS doctor_fullname, appointmentdate AS appointment_date, amount,
       billingdate AS billing_date, status
FROM stg_billing
