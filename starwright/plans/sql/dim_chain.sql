SELECT * FROM dim_chain
