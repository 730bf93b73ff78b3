SELECT d.fullname AS doctor_name, CAST(sum(f.amount) AS DECIMAL(20,2)) AS total_billing
FROM fact_billing f
JOIN dim_doctor d ON d.doctor_id = f.doctor_id
JOIN dim_datetime dt ON dt.datetime_id = f.datetime_id
WHERE dt.year = 2026
GROUP BY d.fullname
ORDER BY total_billing DESC NULLS FIRST, doctor_name
