SELECT 'doctors' AS table_name, doctorid AS src_id, 'fullname' AS column_name, CAST(length(fullname) AS INTEGER) AS length
FROM doctors WHERE length(rtrim(fullname, ' ')) > 100
UNION ALL
SELECT 'doctors' AS table_name, doctorid AS src_id, 'specialty' AS column_name, CAST(length(specialty) AS INTEGER) AS length
FROM doctors WHERE length(rtrim(specialty, ' ')) > 100
UNION ALL
SELECT 'doctors' AS table_name, doctorid AS src_id, 'phone' AS column_name, CAST(length(phone) AS INTEGER) AS length
FROM doctors WHERE length(rtrim(phone, ' ')) > 25
UNION ALL
SELECT 'doctors' AS table_name, doctorid AS src_id, 'email' AS column_name, CAST(length(email) AS INTEGER) AS length
FROM doctors WHERE length(rtrim(email, ' ')) > 100
UNION ALL
SELECT 'patients' AS table_name, patientid AS src_id, 'fullname' AS column_name, CAST(length(fullname) AS INTEGER) AS length
FROM patients WHERE length(rtrim(fullname, ' ')) > 100
UNION ALL
SELECT 'patients' AS table_name, patientid AS src_id, 'gender' AS column_name, CAST(length(gender) AS INTEGER) AS length
FROM patients WHERE length(rtrim(gender, ' ')) > 1
UNION ALL
SELECT 'patients' AS table_name, patientid AS src_id, 'phone' AS column_name, CAST(length(phone) AS INTEGER) AS length
FROM patients WHERE length(rtrim(phone, ' ')) > 25
UNION ALL
SELECT 'patients' AS table_name, patientid AS src_id, 'email' AS column_name, CAST(length(email) AS INTEGER) AS length
FROM patients WHERE length(rtrim(email, ' ')) > 100
UNION ALL
SELECT 'patients' AS table_name, patientid AS src_id, 'address' AS column_name, CAST(length(address) AS INTEGER) AS length
FROM patients WHERE length(rtrim(address, ' ')) > 255
UNION ALL
SELECT 'appointments' AS table_name, appointmentid AS src_id, 'doctorfullname' AS column_name, CAST(length(doctorfullname) AS INTEGER) AS length
FROM appointments WHERE length(rtrim(doctorfullname, ' ')) > 100
UNION ALL
SELECT 'appointments' AS table_name, appointmentid AS src_id, 'patientfullname' AS column_name, CAST(length(patientfullname) AS INTEGER) AS length
FROM appointments WHERE length(rtrim(patientfullname, ' ')) > 100
UNION ALL
SELECT 'appointments' AS table_name, appointmentid AS src_id, 'reason' AS column_name, CAST(length(reason) AS INTEGER) AS length
FROM appointments WHERE length(rtrim(reason, ' ')) > 255
UNION ALL
SELECT 'appointments' AS table_name, appointmentid AS src_id, 'status' AS column_name, CAST(length(status) AS INTEGER) AS length
FROM appointments WHERE length(rtrim(status, ' ')) > 50
UNION ALL
SELECT 'medicalrecords' AS table_name, recordid AS src_id, 'patientfullname' AS column_name, CAST(length(patientfullname) AS INTEGER) AS length
FROM medicalrecords WHERE length(rtrim(patientfullname, ' ')) > 100
UNION ALL
SELECT 'medicalrecords' AS table_name, recordid AS src_id, 'doctorfullname' AS column_name, CAST(length(doctorfullname) AS INTEGER) AS length
FROM medicalrecords WHERE length(rtrim(doctorfullname, ' ')) > 100
UNION ALL
SELECT 'medicalrecords' AS table_name, recordid AS src_id, 'diagnosis' AS column_name, CAST(length(diagnosis) AS INTEGER) AS length
FROM medicalrecords WHERE length(rtrim(diagnosis, ' ')) > 255
UNION ALL
SELECT 'billing' AS table_name, billid AS src_id, 'patientfullname' AS column_name, CAST(length(patientfullname) AS INTEGER) AS length
FROM billing WHERE length(rtrim(patientfullname, ' ')) > 100
UNION ALL
SELECT 'billing' AS table_name, billid AS src_id, 'doctorfullname' AS column_name, CAST(length(doctorfullname) AS INTEGER) AS length
FROM billing WHERE length(rtrim(doctorfullname, ' ')) > 100
UNION ALL
SELECT 'billing' AS table_name, billid AS src_id, 'status' AS column_name, CAST(length(status) AS INTEGER) AS length
FROM billing WHERE length(rtrim(status, ' ')) > 50
UNION ALL
SELECT 'prescriptions' AS table_name, prescriptionid AS src_id, 'patientfullname' AS column_name, CAST(length(patientfullname) AS INTEGER) AS length
FROM prescriptions WHERE length(rtrim(patientfullname, ' ')) > 100
UNION ALL
SELECT 'prescriptions' AS table_name, prescriptionid AS src_id, 'doctorfullname' AS column_name, CAST(length(doctorfullname) AS INTEGER) AS length
FROM prescriptions WHERE length(rtrim(doctorfullname, ' ')) > 100
UNION ALL
SELECT 'prescriptions' AS table_name, prescriptionid AS src_id, 'medication' AS column_name, CAST(length(medication) AS INTEGER) AS length
FROM prescriptions WHERE length(rtrim(medication, ' ')) > 100
UNION ALL
SELECT 'prescriptions' AS table_name, prescriptionid AS src_id, 'dosage' AS column_name, CAST(length(dosage) AS INTEGER) AS length
FROM prescriptions WHERE length(rtrim(dosage, ' ')) > 50
UNION ALL
SELECT 'prescriptions' AS table_name, prescriptionid AS src_id, 'frequency' AS column_name, CAST(length(frequency) AS INTEGER) AS length
FROM prescriptions WHERE length(rtrim(frequency, ' ')) > 50
UNION ALL
SELECT 'insurancedetails' AS table_name, insuranceid AS src_id, 'patientfullname' AS column_name, CAST(length(patientfullname) AS INTEGER) AS length
FROM insurancedetails WHERE length(rtrim(patientfullname, ' ')) > 100
UNION ALL
SELECT 'insurancedetails' AS table_name, insuranceid AS src_id, 'provider' AS column_name, CAST(length(provider) AS INTEGER) AS length
FROM insurancedetails WHERE length(rtrim(provider, ' ')) > 100
UNION ALL
SELECT 'insurancedetails' AS table_name, insuranceid AS src_id, 'policynumber' AS column_name, CAST(length(policynumber) AS INTEGER) AS length
FROM insurancedetails WHERE length(rtrim(policynumber, ' ')) > 50
UNION ALL
SELECT 'appointmentfeedback' AS table_name, feedbackid AS src_id, 'patientfullname' AS column_name, CAST(length(patientfullname) AS INTEGER) AS length
FROM appointmentfeedback WHERE length(rtrim(patientfullname, ' ')) > 100
UNION ALL
SELECT 'appointmentfeedback' AS table_name, feedbackid AS src_id, 'doctorfullname' AS column_name, CAST(length(doctorfullname) AS INTEGER) AS length
FROM appointmentfeedback WHERE length(rtrim(doctorfullname, ' ')) > 100
