SELECT dt.year, dt.month, d.specialty, CAST(sum(f.amount) AS DECIMAL(20,2)) AS total_billing,
       count(*) AS bill_count
FROM fact_billing f
JOIN dim_doctor d ON d.doctor_id = f.doctor_id
JOIN dim_datetime dt ON dt.datetime_id = f.datetime_id
GROUP BY dt.year, dt.month, d.specialty
ORDER BY dt.year, dt.month, d.specialty NULLS FIRST
