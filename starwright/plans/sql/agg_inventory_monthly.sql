SELECT * FROM agg_inventory_monthly
