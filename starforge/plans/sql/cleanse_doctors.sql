SELECT src_ord, fullname, specialty, phone, email, DATE '2026-06-15' AS effective_date FROM stg_doctor
