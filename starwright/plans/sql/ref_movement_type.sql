SELECT * FROM ref_movement_type
