SELECT * FROM (
    SELECT 'doctors' AS source_table, doctorid AS src_id,
           CASE WHEN specialty NOT IN (SELECT specialty FROM allowed) THEN 'specialty_not_allowed'
                WHEN fullname IS NULL THEN 'missing_name'
                WHEN phone IS NULL THEN 'missing_phone'
                WHEN email IS NULL THEN 'missing_email'
                WHEN doctorid NOT IN (SELECT src_ord FROM dedup_doctor) THEN 'duplicate' END AS reason
    FROM doctors
    UNION ALL
    SELECT 'patients', patientid,
           CASE WHEN fullname IS NULL THEN 'missing_name'
                WHEN birthdate IS NULL THEN 'missing_birthdate'
                WHEN birthdate > DATE '2026-06-15' THEN 'future_birthdate' END
    FROM patients
    UNION ALL
    SELECT 'billing', billid,
           CASE WHEN CAST(billingdate AS TIMESTAMP) < TIMESTAMP '2025-06-15 12:00:00' THEN 'too_old'
                WHEN amount < 0 THEN 'negative_amount' END
    FROM billing
) WHERE reason IS NOT NULL
