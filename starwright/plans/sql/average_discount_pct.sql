SELECT substr(SKDateID::VARCHAR, 1, 4) || '-' || substr(SKDateID::VARCHAR, 5, 2) AS YearMonth,
  sum(TotalGrossAmount)::DECIMAL(38,4) AS Gross, sum(TotalDiscountAmount)::DECIMAL(38,4) AS Discount,
  CASE WHEN coalesce(sum(TotalGrossAmount), 0) = 0 THEN NULL
    ELSE 100 * sum(TotalDiscountAmount)::DOUBLE / sum(TotalGrossAmount)::DOUBLE END AS AvgDiscountPct
FROM agg_sales_daily WHERE SKDateID <> -1 GROUP BY 1
