SELECT SKProductID, YearMonth, sum(TotalNetAmount)::DECIMAL(38,4) AS SalesAmount, sum(ReturnNetAmount)::DECIMAL(38,4) AS ReturnAmount,
  CASE WHEN sum(TotalNetAmount) + sum(ReturnNetAmount) = 0 THEN NULL
    ELSE sum(ReturnNetAmount)::DOUBLE / (sum(TotalNetAmount) + sum(ReturnNetAmount))::DOUBLE END AS ReturnRate
FROM agg_sales_monthly GROUP BY SKProductID, YearMonth
