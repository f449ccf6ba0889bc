SELECT * FROM fct_visit
