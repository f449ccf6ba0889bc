SELECT * FROM dim_lpu
