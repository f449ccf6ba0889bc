SELECT * FROM dim_activity_type
