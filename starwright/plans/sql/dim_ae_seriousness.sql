SELECT * FROM dim_ae_seriousness
