SELECT * FROM ref_employee
