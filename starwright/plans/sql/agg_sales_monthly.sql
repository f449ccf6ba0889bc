SELECT * FROM agg_sales_monthly
