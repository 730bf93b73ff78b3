, known AS (
    SELECT patientid, fullname, birthdate FROM patients
    WHERE fullname IS NOT NULL AND birthdate <= DATE '2026-06-15'
), fact AS (
    SELECT 'fact_billing' AS fact_table, billid AS src_id, patientid, doctorfullname, billingdate AS event_date,
           amount, NULL::INT AS rating
    FROM stg_billing JOIN known ON patientfullname = fullname AND patientbirthdate = birthdate
    WHERE billingdate IS NOT NULL
    UNION ALL
    SELECT 'fact_satisfaction', feedbackid, patientid, doctorfullname, feedbackdate, NULL, rating
    FROM appointmentfeedback JOIN known ON patientfullname = fullname
), judged AS (
    SELECT f.*, h.doctor_id, h.specialty, coalesce(h.iscurrent, FALSE) AS is_current,
           coalesce(event_date BETWEEN effective_date AND coalesce(expiration_date - 1, DATE '9999-01-01'), FALSE) AS valid
    FROM fact f JOIN doctorhistory h ON h.fullname = f.doctorfullname
)
SELECT fact_table, src_id, patientid AS patient_src, doctor_id, specialty, event_date, amount, rating,
       valid AS valid_at_event, is_current
FROM judged WHERE valid OR is_current
