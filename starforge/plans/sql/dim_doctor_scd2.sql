SELECT doctor_id, src_ord, fullname, specialty, phone, email, effective_date, expiration_date, iscurrent
FROM dim_doctor
