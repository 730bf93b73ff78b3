SELECT a.doctorfullname AS doctor_name, a.appointmentdate, a.reason, a.status
FROM appointments a
JOIN doctors d ON d.fullname = a.doctorfullname
WHERE CAST(a.appointmentdate AS TIMESTAMP) >= TIMESTAMP '2026-06-15 12:00:00'
ORDER BY a.appointmentdate, doctor_name
