SELECT * FROM gold_dim_warehouse
