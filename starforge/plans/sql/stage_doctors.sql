SELECT doctorid AS src_ord, fullname, specialty, phone, email, DATE '2026-06-15' AS effective_date,
       TIMESTAMP '2026-06-15 12:00:00' AS last_modified
FROM doctors
