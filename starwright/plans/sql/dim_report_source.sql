SELECT * FROM dim_report_source
