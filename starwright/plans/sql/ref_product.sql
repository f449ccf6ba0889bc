SELECT * FROM ref_product
