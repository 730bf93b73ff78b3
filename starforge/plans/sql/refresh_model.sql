-- One warehouse refresh into an empty warehouse, in DuckDB SQL over the
-- operational tables. Clock: 2026-06-15 12:00:00 (today 2026-06-15).
-- Ids follow the library's stated orders so results compare row for row.
allowed AS (
    SELECT specialty FROM allowed_specialties
    UNION
    SELECT * FROM (VALUES ('Cardiology'), ('Neurology'), ('Orthopedics'), ('Pediatrics'), ('Dermatology')) v(specialty)
),
stg_doctor AS (
    SELECT doctorid AS src_ord, fullname, specialty, phone, email
    FROM doctors
    WHERE NOT coalesce(specialty NOT IN (SELECT specialty FROM allowed)
                       OR fullname IS NULL OR phone IS NULL OR email IS NULL, false)
),
dedup_doctor AS (
    SELECT s.* FROM stg_doctor s
    WHERE s.specialty IS NULL
       OR s.src_ord = (SELECT min(t.src_ord) FROM stg_doctor t
                       WHERE t.fullname = s.fullname AND t.specialty = s.specialty)
),
doctor_seq AS (
    SELECT *,
           CASE WHEN lag(phone) OVER w IS NULL OR phone <> lag(phone) OVER w OR email <> lag(email) OVER w
                THEN 1 ELSE 0 END AS segstart
    FROM dedup_doctor
    WINDOW w AS (PARTITION BY fullname ORDER BY src_ord)
),
doctor_seg AS (
    SELECT *, sum(segstart) OVER (PARTITION BY fullname ORDER BY src_ord) AS seg FROM doctor_seq
),
doctor_prev AS (
    SELECT *, last_value(specialty IGNORE NULLS) OVER (
               PARTITION BY fullname, seg ORDER BY src_ord
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_specialty
    FROM doctor_seg
),
doctor_kept AS (
    SELECT * FROM doctor_prev
    WHERE specialty IS NULL OR prev_specialty IS NULL OR specialty <> prev_specialty
),
doctor_cur AS (
    SELECT *,
           seg = max(seg) OVER (PARTITION BY fullname)
           AND (specialty IS NULL
                OR src_ord = max(CASE WHEN specialty IS NOT NULL THEN src_ord END)
                             OVER (PARTITION BY fullname, seg)) AS iscurrent
    FROM doctor_kept
),
dim_doctor AS (
    SELECT row_number() OVER (ORDER BY src_ord) AS doctor_id, src_ord, fullname, specialty, phone, email,
           DATE '2026-06-15' AS effective_date,
           CASE WHEN iscurrent THEN NULL ELSE DATE '2026-06-15' END AS expiration_date,
           iscurrent
    FROM doctor_cur
),
cur_doctor AS (SELECT * FROM dim_doctor WHERE iscurrent),
dim_specialty AS (
    SELECT row_number() OVER (ORDER BY specialty) AS specialty_id, specialty
    FROM (SELECT DISTINCT specialty FROM dedup_doctor WHERE specialty IS NOT NULL AND specialty <> '')
),
dim_patient AS (
    SELECT row_number() OVER (ORDER BY patientid) AS patient_id, patientid AS src_ord,
           fullname, birthdate, gender, phone, email, address
    FROM patients
    WHERE fullname IS NOT NULL AND birthdate IS NOT NULL AND birthdate <= DATE '2026-06-15'
),
dim_insurance AS (
    SELECT row_number() OVER (ORDER BY i.insuranceid, p.patient_id) AS insurance_id,
           i.insuranceid AS src_ord, p.patient_id, p.src_ord AS patient_src,
           i.provider, i.policynumber AS policy_number, i.expirationdate AS expiration_date
    FROM insurancedetails i
    JOIN dim_patient p ON p.fullname = i.patientfullname AND p.birthdate = i.patientbirthdate
),
stg_billing AS (
    SELECT * FROM billing
    WHERE NOT coalesce(CAST(billingdate AS TIMESTAMP) < TIMESTAMP '2025-06-15 12:00:00' OR amount < 0, false)
),
date_passes AS (
    SELECT appointmentdate AS d, 1 AS pass FROM appointments WHERE appointmentdate IS NOT NULL
    UNION ALL SELECT billingdate, 2 FROM stg_billing WHERE billingdate IS NOT NULL
    UNION ALL SELECT feedbackdate, 3 FROM appointmentfeedback WHERE feedbackdate IS NOT NULL
),
dim_datetime AS (
    SELECT row_number() OVER (ORDER BY pass, d) AS datetime_id, d AS full_datetime, d AS date,
           CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
    FROM (SELECT d, min(pass) AS pass FROM date_passes GROUP BY d)
),
dim_appointment AS (
    SELECT row_number() OVER (ORDER BY a.appointmentid, p.patient_id, d.doctor_id) AS appointment_id,
           a.appointmentid AS appointment_src, p.patient_id, p.src_ord AS patient_src,
           d.doctor_id, d.src_ord AS doctor_src, dt.datetime_id, a.appointmentdate AS appointment_date,
           a.reason, a.status
    FROM appointments a
    JOIN dim_patient p ON p.fullname = a.patientfullname AND p.birthdate = a.patientbirthdate
    JOIN cur_doctor d ON d.fullname = a.doctorfullname
    JOIN dim_datetime dt ON dt.full_datetime = a.appointmentdate
),
appointment_keys AS (
    SELECT p.fullname AS pn, p.birthdate AS pb, d.fullname AS dn, da.appointment_date AS ad,
           da.appointment_id, da.appointment_src
    FROM dim_appointment da
    JOIN dim_patient p ON p.patient_id = da.patient_id
    JOIN cur_doctor d ON d.doctor_id = da.doctor_id
),
backfill AS (
    SELECT b.billid AS src_ord, count(k.appointment_id) AS match_count,
           arg_min(k.appointment_src, k.appointment_id) AS appointment_src,
           min(k.appointment_id) AS appointment_id
    FROM stg_billing b
    LEFT JOIN appointment_keys k
      ON k.pn = b.patientfullname AND k.pb = b.patientbirthdate AND k.dn = b.doctorfullname
     AND k.ad = b.appointmentdate
    GROUP BY b.billid
),
fact_billing AS (
    SELECT row_number() OVER (ORDER BY b.billid, p.patient_id, d.doctor_id) AS billing_id,
           b.billid AS billing_src, p.patient_id, p.src_ord AS patient_src, d.doctor_id,
           d.src_ord AS doctor_src, dt.datetime_id, dt.full_datetime AS billing_datetime,
           bf.appointment_id, bf.appointment_src, b.amount, b.billingdate AS billing_date, b.status
    FROM stg_billing b
    JOIN dim_patient p ON p.fullname = b.patientfullname AND p.birthdate = b.patientbirthdate
    JOIN cur_doctor d ON d.fullname = b.doctorfullname
    LEFT JOIN dim_datetime dt ON dt.full_datetime = b.billingdate
    LEFT JOIN backfill bf ON bf.src_ord = b.billid
    WHERE b.billingdate IS NOT NULL
),
fact_satisfaction AS (
    SELECT row_number() OVER (ORDER BY f.feedbackid, p.patient_id, d.doctor_id, a.appointment_id NULLS FIRST)
               AS satisfaction_id,
           f.feedbackid AS feedback_src, p.patient_id, p.src_ord AS patient_src, d.doctor_id,
           d.src_ord AS doctor_src, dt.datetime_id, dt.full_datetime AS feedback_datetime,
           a.appointment_id, a.appointment_src, f.rating, f.comments, f.feedbackdate AS feedback_date
    FROM appointmentfeedback f
    JOIN dim_patient p ON p.fullname = f.patientfullname
    JOIN cur_doctor d ON d.fullname = f.doctorfullname
    LEFT JOIN dim_datetime dt ON dt.full_datetime = f.feedbackdate
    LEFT JOIN dim_datetime dta ON dta.full_datetime = f.appointmentdate
    LEFT JOIN dim_appointment a
      ON a.patient_id = p.patient_id AND a.doctor_id = d.doctor_id AND a.datetime_id = dta.datetime_id
)
