SELECT * FROM fct_prescription
