WITH q AS (SELECT YearNum, (MonthNum - 1) // 3 + 1 AS QuarterNum, sum(TotalNetAmount) AS n FROM agg_sales_monthly GROUP BY ALL)
SELECT q.YearNum::INTEGER AS YearNum, q.QuarterNum::INTEGER AS QuarterNum, q.n::DECIMAL(38,4) AS NetSales,
  p.n::DECIMAL(38,4) AS PriorNetSales,
  CASE WHEN p.n IS NULL OR p.n = 0 THEN NULL ELSE (q.n - p.n)::DOUBLE / p.n::DOUBLE END AS YoyChange
FROM q LEFT JOIN q p ON p.YearNum = q.YearNum - 1 AND p.QuarterNum = q.QuarterNum
