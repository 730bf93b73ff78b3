SELECT * FROM (
    SELECT 'appointments' AS source_table, a.appointmentid AS src_id,
           NOT EXISTS (SELECT 1 FROM dim_patient p
                       WHERE p.fullname = a.patientfullname AND p.birthdate = a.patientbirthdate) AS no_patient,
           NOT EXISTS (SELECT 1 FROM cur_doctor d WHERE d.fullname = a.doctorfullname) AS no_doctor,
           NOT EXISTS (SELECT 1 FROM dim_datetime t WHERE t.full_datetime = a.appointmentdate) AS no_date
    FROM appointments a
    UNION ALL
    SELECT 'billing', b.billid,
           NOT EXISTS (SELECT 1 FROM dim_patient p
                       WHERE p.fullname = b.patientfullname AND p.birthdate = b.patientbirthdate),
           NOT EXISTS (SELECT 1 FROM cur_doctor d WHERE d.fullname = b.doctorfullname),
           b.billingdate IS NULL
    FROM stg_billing b
    UNION ALL
    SELECT 'appointmentfeedback', f.feedbackid,
           NOT EXISTS (SELECT 1 FROM dim_patient p WHERE p.fullname = f.patientfullname),
           NOT EXISTS (SELECT 1 FROM cur_doctor d WHERE d.fullname = f.doctorfullname),
           false
    FROM appointmentfeedback f
) WHERE no_patient OR no_doctor OR no_date
