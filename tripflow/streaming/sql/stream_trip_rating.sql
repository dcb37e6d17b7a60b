SELECT trip_id, rate_type, trip_distance, trip_duration_minutes, fare_amount FROM (${trip_rating_load})
