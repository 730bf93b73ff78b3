SELECT patient_id, src_ord, fullname, birthdate, gender, phone, email, address FROM dim_patient
