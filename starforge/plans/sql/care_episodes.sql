, care AS (
    SELECT patientfullname AS name, patientbirthdate AS birth, appointmentdate AS day, doctorfullname AS doctor, 'visit' AS kind, NULL AS amount
    FROM appointments WHERE lower(trim(status, ' ')) = 'completed'
    UNION ALL SELECT patientfullname, patientbirthdate, date, doctorfullname, 'record', NULL FROM medicalrecords
    UNION ALL SELECT patientfullname, patientbirthdate, recorddate, doctorfullname, 'prescription', NULL FROM prescriptions
    UNION ALL SELECT patientfullname, patientbirthdate, appointmentdate, doctorfullname, 'bill', amount FROM billing
)
, dated AS (
    SELECT *, coalesce(day - lag(day) OVER (PARTITION BY name, birth ORDER BY day) > 30, true) AS begins
    FROM care WHERE name IS NOT NULL AND birth IS NOT NULL AND day IS NOT NULL
)
, numbered AS (
    SELECT *, sum(begins::int) OVER (PARTITION BY name, birth ORDER BY day) AS episode FROM dated
)
, episode AS (
    SELECT name, birth, min(day) AS first_date, max(day) AS last_date,
        count(*) FILTER (kind = 'visit') AS visits, count(*) FILTER (kind = 'record') AS records,
        count(*) FILTER (kind = 'prescription') AS prescriptions, count(*) FILTER (kind = 'bill') AS bills,
        count(DISTINCT doctor) AS doctors, coalesce(sum(amount), 0)::decimal(20, 2) AS billed
    FROM numbered GROUP BY name, birth, episode
)
SELECT *, first_date - lag(last_date) OVER (PARTITION BY name, birth ORDER BY first_date) AS days_since_previous FROM episode
