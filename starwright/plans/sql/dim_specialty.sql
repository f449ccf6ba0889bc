SELECT * FROM dim_specialty
