SELECT * FROM dim_manufacturer
