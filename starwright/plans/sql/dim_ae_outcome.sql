SELECT * FROM dim_ae_outcome
