SELECT * FROM fct_adverse_event
