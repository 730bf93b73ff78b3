SELECT specialty,
       CASE WHEN n = 0 THEN NULL
            ELSE CAST(CAST((200 * s + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_rating
FROM (
    SELECT d.specialty, sum(f.rating) AS s, count(f.rating) AS n
    FROM fact_satisfaction f
    JOIN dim_doctor d ON d.doctor_id = f.doctor_id
    JOIN dim_specialty ds ON ds.specialty = d.specialty
    GROUP BY d.specialty
)
ORDER BY avg_rating DESC NULLS FIRST, specialty
