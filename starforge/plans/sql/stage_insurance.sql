SELECT insuranceid AS src_ord, patientfullname AS patient_fullname, patientbirthdate AS patient_birthdate,
       provider, policynumber AS policy_number, expirationdate AS expiration_date,
       TIMESTAMP '2026-06-15 12:00:00' AS last_modified
FROM insurancedetails
