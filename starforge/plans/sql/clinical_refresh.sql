, visit AS (
    SELECT patientfullname, patientbirthdate, doctorfullname, date, count(*) AS n, min(recordid) AS least
    FROM medicalrecords GROUP BY ALL
)
, event AS (
    SELECT 'fact_medical_record' AS fact_table, recordid AS src_id, patientfullname, patientbirthdate, doctorfullname,
        date AS event_date, diagnosis, treatment, NULL AS medication, NULL AS dosage, NULL AS frequency, notes,
        NULL AS record_matches, NULL AS record_src
    FROM medicalrecords
    UNION ALL
    SELECT 'fact_prescription', prescriptionid, p.patientfullname, p.patientbirthdate, p.doctorfullname, recorddate,
        NULL, NULL, medication, dosage, frequency, notes, coalesce(v.n, 0), v.least
    FROM prescriptions p
    LEFT JOIN visit v ON v.patientfullname = p.patientfullname AND v.patientbirthdate = p.patientbirthdate
        AND v.doctorfullname = p.doctorfullname AND v.date = p.recorddate
)
SELECT e.fact_table, e.src_id, p.src_ord AS patient_src, d.src_ord AS doctor_src, e.event_date, e.diagnosis, e.treatment,
    e.medication, e.dosage, e.frequency, e.notes, e.record_matches, e.record_src
FROM event e
JOIN dim_patient p ON p.fullname = e.patientfullname AND p.birthdate = e.patientbirthdate
JOIN cur_doctor d ON d.fullname = e.doctorfullname
