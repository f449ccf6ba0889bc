WITH days AS (SELECT DATE '1900-01-01' AS d UNION ALL
  SELECT (DATE '2015-01-01' + to_days(i::INTEGER))::DATE FROM range(0, DATE '2036-12-31' - DATE '2015-01-01' + 1) t(i)),
keys AS (SELECT OrderDateKey AS k FROM fct_sales UNION ALL SELECT DateKey FROM fct_inventory_movement
  UNION ALL SELECT DateKey FROM fct_visit UNION ALL SELECT DateKey FROM fct_prescription
  UNION ALL SELECT ReportDateKey FROM fct_adverse_event),
counts AS (SELECT k, count(*) AS n FROM keys GROUP BY k)
SELECT CASE WHEN d = DATE '1900-01-01' THEN -1 ELSE strftime(d, '%Y%m%d')::INTEGER END AS SKDateID, d AS CalendarDate,
  day(d)::INTEGER AS DayOfMonth, month(d)::INTEGER AS MonthNum, strftime(d, '%B') AS MonthName, quarter(d)::INTEGER AS QuarterNum,
  year(d)::INTEGER AS YearNum, CASE WHEN d = DATE '1900-01-01' THEN 'N/A' ELSE strftime(d, '%Y-%m') END AS YearMonth,
  year(d - INTERVAL 3 MONTH)::INTEGER AS FiscalYear, quarter(d - INTERVAL 3 MONTH)::INTEGER AS FiscalQuarter,
  coalesce(counts.n, 0)::BIGINT AS FactRows
FROM days LEFT JOIN counts ON counts.k = CASE WHEN d = DATE '1900-01-01' THEN -1 ELSE strftime(d, '%Y%m%d')::INTEGER END
