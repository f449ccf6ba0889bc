SELECT * FROM agg_adverse_event_monthly
