SELECT specialty_id, specialty FROM dim_specialty
