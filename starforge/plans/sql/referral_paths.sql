, contact AS (
    SELECT * FROM (
        SELECT patientfullname AS name, patientbirthdate AS birth, doctorfullname AS doctor, appointmentdate AS day
        FROM appointments WHERE lower(trim(status, ' ')) = 'completed'
        UNION SELECT patientfullname, patientbirthdate, doctorfullname, date FROM medicalrecords
    )
    WHERE name IS NOT NULL AND birth IS NOT NULL AND doctor IS NOT NULL AND day IS NOT NULL
)
, moved AS (
    SELECT a.doctor AS from_doctor, b.doctor AS to_doctor, count(DISTINCT (a.name, a.birth)) AS patients
    FROM contact a JOIN contact b ON a.name = b.name AND a.birth = b.birth AND a.doctor <> b.doctor
    WHERE b.day - a.day BETWEEN 1 AND 30
    GROUP BY ALL
)
SELECT from_doctor, to_doctor, patients, patients / seen AS share
FROM moved JOIN (SELECT doctor AS from_doctor, count(DISTINCT (name, birth)) AS seen FROM contact GROUP BY ALL) USING (from_doctor)
