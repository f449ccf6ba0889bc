SELECT * FROM agg_visit_monthly
