SELECT * FROM agg_sales_daily
