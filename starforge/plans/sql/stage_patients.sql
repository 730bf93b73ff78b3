SELECT patientid AS src_ord, fullname, birthdate, gender, phone, email, address,
       TIMESTAMP '2026-06-15 12:00:00' AS last_modified
FROM patients
