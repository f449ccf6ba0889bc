SELECT s.YearNum::INTEGER AS YearNum, ((s.MonthNum - 1) // 3 + 1)::INTEGER AS QuarterNum, coalesce(p.RxOtcType, 'N/A') AS RxOtcType,
  sum(s.TotalNetAmount)::DECIMAL(38,4) AS NetSales, sum(s.TotalQty)::BIGINT AS Qty
FROM agg_sales_monthly s LEFT JOIN gold_dim_product p ON p.SKProductID = s.SKProductID GROUP BY 1, 2, 3
