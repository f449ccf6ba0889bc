WITH g AS (SELECT coalesce(p.ProductName, 'N/A') AS ProductName, sum(s.ReturnNetAmount) AS ReturnAmount, sum(s.ReturnQty) AS ReturnQty
  FROM agg_sales_monthly s LEFT JOIN gold_dim_product p ON p.SKProductID = s.SKProductID WHERE s.YearNum = 2025 GROUP BY 1)
SELECT ProductName, ReturnAmount::DECIMAL(38,4) AS ReturnAmount, ReturnQty::BIGINT AS ReturnQty FROM g
WHERE ReturnQty <> 0 OR ReturnAmount <> 0 ORDER BY ReturnAmount DESC, ProductName LIMIT 10
