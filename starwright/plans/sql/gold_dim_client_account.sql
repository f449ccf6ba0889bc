SELECT * FROM gold_dim_client_account
