SELECT patientid AS src_ord, fullname, birthdate, gender, phone, email, address
FROM patients
WHERE fullname IS NOT NULL AND birthdate IS NOT NULL AND birthdate <= DATE '2026-06-15'
