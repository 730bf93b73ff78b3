SELECT 'doctors' AS table_name, [CAST(fullname AS VARCHAR)] AS key_values, count(*) AS row_count,
       count(DISTINCT (fullname, specialty, phone, email)) AS distinct_rows
FROM doctors WHERE fullname IS NOT NULL
GROUP BY fullname HAVING count(*) > 1
UNION ALL
SELECT 'patients' AS table_name, [CAST(fullname AS VARCHAR), CAST(birthdate AS VARCHAR)] AS key_values, count(*) AS row_count,
       count(DISTINCT (fullname, birthdate, gender, phone, email, address)) AS distinct_rows
FROM patients WHERE fullname IS NOT NULL AND birthdate IS NOT NULL
GROUP BY fullname, birthdate HAVING count(*) > 1
UNION ALL
SELECT 'appointments' AS table_name, [CAST(doctorfullname AS VARCHAR), CAST(patientfullname AS VARCHAR), CAST(patientbirthdate AS VARCHAR), CAST(appointmentdate AS VARCHAR)] AS key_values, count(*) AS row_count,
       count(DISTINCT (doctorfullname, patientfullname, patientbirthdate, appointmentdate, reason, status)) AS distinct_rows
FROM appointments WHERE doctorfullname IS NOT NULL AND patientfullname IS NOT NULL AND patientbirthdate IS NOT NULL AND appointmentdate IS NOT NULL
GROUP BY doctorfullname, patientfullname, patientbirthdate, appointmentdate HAVING count(*) > 1
UNION ALL
SELECT 'medicalrecords' AS table_name, [CAST(patientfullname AS VARCHAR), CAST(patientbirthdate AS VARCHAR), CAST(doctorfullname AS VARCHAR), CAST(date AS VARCHAR)] AS key_values, count(*) AS row_count,
       count(DISTINCT (patientfullname, patientbirthdate, doctorfullname, date, diagnosis, treatment, notes)) AS distinct_rows
FROM medicalrecords WHERE patientfullname IS NOT NULL AND patientbirthdate IS NOT NULL AND doctorfullname IS NOT NULL AND date IS NOT NULL
GROUP BY patientfullname, patientbirthdate, doctorfullname, date HAVING count(*) > 1
UNION ALL
SELECT 'billing' AS table_name, [CAST(patientfullname AS VARCHAR), CAST(patientbirthdate AS VARCHAR), CAST(doctorfullname AS VARCHAR), CAST(appointmentdate AS VARCHAR)] AS key_values, count(*) AS row_count,
       count(DISTINCT (patientfullname, patientbirthdate, doctorfullname, appointmentdate, amount, billingdate, status)) AS distinct_rows
FROM billing WHERE patientfullname IS NOT NULL AND patientbirthdate IS NOT NULL AND doctorfullname IS NOT NULL AND appointmentdate IS NOT NULL
GROUP BY patientfullname, patientbirthdate, doctorfullname, appointmentdate HAVING count(*) > 1
UNION ALL
SELECT 'prescriptions' AS table_name, [CAST(patientfullname AS VARCHAR), CAST(patientbirthdate AS VARCHAR), CAST(doctorfullname AS VARCHAR), CAST(recorddate AS VARCHAR)] AS key_values, count(*) AS row_count,
       count(DISTINCT (patientfullname, patientbirthdate, doctorfullname, recorddate, medication, dosage, frequency, notes)) AS distinct_rows
FROM prescriptions WHERE patientfullname IS NOT NULL AND patientbirthdate IS NOT NULL AND doctorfullname IS NOT NULL AND recorddate IS NOT NULL
GROUP BY patientfullname, patientbirthdate, doctorfullname, recorddate HAVING count(*) > 1
UNION ALL
SELECT 'insurancedetails' AS table_name, [CAST(patientfullname AS VARCHAR), CAST(patientbirthdate AS VARCHAR), CAST(provider AS VARCHAR), CAST(policynumber AS VARCHAR)] AS key_values, count(*) AS row_count,
       count(DISTINCT (patientfullname, patientbirthdate, provider, policynumber, expirationdate)) AS distinct_rows
FROM insurancedetails WHERE patientfullname IS NOT NULL AND patientbirthdate IS NOT NULL AND provider IS NOT NULL AND policynumber IS NOT NULL
GROUP BY patientfullname, patientbirthdate, provider, policynumber HAVING count(*) > 1
UNION ALL
SELECT 'appointmentfeedback' AS table_name, [CAST(patientfullname AS VARCHAR), CAST(doctorfullname AS VARCHAR), CAST(appointmentdate AS VARCHAR)] AS key_values, count(*) AS row_count,
       count(DISTINCT (patientfullname, doctorfullname, appointmentdate, rating, comments, feedbackdate)) AS distinct_rows
FROM appointmentfeedback WHERE patientfullname IS NOT NULL AND doctorfullname IS NOT NULL AND appointmentdate IS NOT NULL
GROUP BY patientfullname, doctorfullname, appointmentdate HAVING count(*) > 1
