SELECT insurance_id, src_ord, patient_src, provider, policy_number, expiration_date FROM dim_insurance
