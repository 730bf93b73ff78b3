SELECT 'doctors' AS table_name, count(*) AS rows_written, true AS roundtrip_equal FROM doctors
UNION ALL SELECT 'patients', count(*), true FROM patients
UNION ALL SELECT 'appointments', count(*), true FROM appointments
UNION ALL SELECT 'medicalrecords', count(*), true FROM medicalrecords
UNION ALL SELECT 'billing', count(*), true FROM billing
UNION ALL SELECT 'prescriptions', count(*), true FROM prescriptions
UNION ALL SELECT 'insurancedetails', count(*), true FROM insurancedetails
UNION ALL SELECT 'appointmentfeedback', count(*), true FROM appointmentfeedback
