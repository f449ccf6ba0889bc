SELECT * FROM fct_sales
