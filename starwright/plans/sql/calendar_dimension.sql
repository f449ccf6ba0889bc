WITH days AS (SELECT DATE '1900-01-01' AS d UNION ALL
  SELECT (DATE '2015-01-01' + to_days(i::INTEGER))::DATE FROM range(0, DATE '2036-12-31' - DATE '2015-01-01' + 1) t(i)),
keys AS (SELECT OrderDateKey AS k FROM fct_sales UNION ALL SELECT DateKey FROM fct_inventory_movement
  UNION ALL SELECT DateKey FROM fct_visit UNION ALL SELECT DateKey FROM fct_prescription
  UNION ALL SELECT ReportDateKey FROM fct_adverse_event),
counts AS (SELECT k, count(*) AS n FROM keys GROUP BY k),
cal AS (SELECT CASE WHEN d = DATE '1900-01-01' THEN -1 ELSE strftime(d, '%Y%m%d')::INTEGER END AS DateKey, d AS DateValue,
  dayofyear(d)::INTEGER AS DayOfYear, day(d)::INTEGER AS DayOfMonth, isodow(d)::INTEGER AS DayOfWeek,
  strftime(d, '%A') AS DayName, upper(left(strftime(d, '%A'), 3)) AS DayShort, strftime(d, '%B') AS MonthName,
  upper(left(strftime(d, '%B'), 3)) AS MonthShort,
  ((dayofyear(d) - 1 + isodow(date_trunc('year', d)) - 1) // 7 + 1)::INTEGER AS WeekOfYear,
  ((day(d) - 1 + isodow(date_trunc('month', d)) - 1) // 7 + 1)::INTEGER AS WeekOfMonth,
  month(d)::INTEGER AS MonthNum, quarter(d)::INTEGER AS QuarterNum, year(d)::INTEGER AS YearNum,
  strftime(d, '%m-%Y') AS MonthYear, upper(left(strftime(d, '%B'), 3)) || '-' || strftime(d, '%Y') AS MonYear,
  year(d - INTERVAL 3 MONTH)::INTEGER AS FiscalYear, quarter(d - INTERVAL 3 MONTH)::INTEGER AS FiscalQuarter,
  month(d - INTERVAL 3 MONTH)::INTEGER AS FiscalMonth FROM days)
SELECT cal.*, coalesce(counts.n, 0)::BIGINT AS FactRows FROM cal LEFT JOIN counts ON counts.k = cal.DateKey
