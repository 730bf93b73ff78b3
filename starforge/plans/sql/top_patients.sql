SELECT patientfullname AS patient_name, count(*) AS total_appointments
FROM appointments
WHERE appointmentdate >= DATE '2026-03-15'
GROUP BY patientfullname
ORDER BY total_appointments DESC, patient_name NULLS FIRST
LIMIT 5
