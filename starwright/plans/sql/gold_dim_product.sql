SELECT * FROM gold_dim_product
