SELECT src_ord, match_count, appointment_src FROM backfill
