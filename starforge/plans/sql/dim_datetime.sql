SELECT datetime_id, full_datetime, date, year, month, day FROM dim_datetime
