SELECT * FROM agg_prescription_monthly
