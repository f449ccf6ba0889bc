SELECT * FROM gold_dim_employee
