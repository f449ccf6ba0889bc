SELECT * FROM dim_legal_entity
