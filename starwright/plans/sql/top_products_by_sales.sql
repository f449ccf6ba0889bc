WITH g AS (SELECT coalesce(p.ProductName, 'N/A') AS ProductName, sum(s.TotalNetAmount) AS NetSales, sum(s.TotalQty) AS Qty
  FROM agg_sales_monthly s LEFT JOIN gold_dim_product p ON p.SKProductID = s.SKProductID WHERE s.YearNum = 2025 GROUP BY 1)
SELECT row_number() OVER (ORDER BY NetSales DESC, ProductName)::INTEGER AS Rank, ProductName, NetSales::DECIMAL(38,4) AS NetSales,
  Qty::BIGINT AS Qty FROM g ORDER BY NetSales DESC, ProductName LIMIT 10
