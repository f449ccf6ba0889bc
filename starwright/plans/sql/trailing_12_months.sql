SELECT '2025-01' AS FromMonth, '2025-12' AS ToMonth, sum(TotalNetAmount)::DECIMAL(38,4) AS NetSales, sum(TotalQty)::BIGINT AS Qty,
  sum(OrderLineCnt)::BIGINT AS OrderLines
FROM agg_sales_monthly WHERE MonthStartDate BETWEEN DATE '2025-01-01' AND DATE '2025-12-01'
