SELECT * FROM ref_warehouse
