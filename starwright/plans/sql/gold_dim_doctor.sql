SELECT * FROM gold_dim_doctor
