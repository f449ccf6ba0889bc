SELECT * FROM dim_warehouse
