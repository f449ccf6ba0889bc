WITH s AS (SELECT SKProductID, YearNum, YearMonth, sum(TotalNetAmount) AS n FROM agg_sales_monthly GROUP BY ALL),
v AS (SELECT SKProductID, YearNum, YearMonth, sum(VisitCnt) AS c FROM agg_visit_monthly GROUP BY ALL),
k AS (SELECT SKProductID, YearNum, YearMonth FROM s UNION SELECT SKProductID, YearNum, YearMonth FROM v),
m AS (SELECT k.SKProductID, k.YearNum, k.YearMonth, coalesce(s.n, 0) AS n, coalesce(v.c, 0) AS c FROM k
  LEFT JOIN s ON s.SKProductID = k.SKProductID AND s.YearMonth = k.YearMonth
  LEFT JOIN v ON v.SKProductID = k.SKProductID AND v.YearMonth = k.YearMonth),
p AS (SELECT SKProductID, YearMonth AS Period, n, c FROM m
  UNION ALL SELECT SKProductID, YearNum::VARCHAR, sum(n), sum(c) FROM m GROUP BY SKProductID, YearNum)
SELECT SKProductID, Period, n::DECIMAL(38,4) AS NetAmount, c::BIGINT AS Visits,
  CASE WHEN c = 0 THEN NULL ELSE n::DOUBLE / c::DOUBLE END AS SalesPerVisit FROM p
