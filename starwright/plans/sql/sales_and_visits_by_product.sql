SELECT coalesce(p.ProductName, 'N/A') AS ProductName, sum(a.VisitCnt)::BIGINT AS Visits, sum(a.PrescriptionsCnt)::BIGINT AS Prescriptions,
  sum(a.NetAmount)::DECIMAL(38,4) AS NetSales,
  CASE WHEN sum(a.VisitCnt) = 0 THEN NULL ELSE sum(a.NetAmount)::DOUBLE / sum(a.VisitCnt)::DOUBLE END AS SalesPerVisit
FROM agg_promo_effect_monthly a LEFT JOIN gold_dim_product p ON p.SKProductID = a.SKProductID WHERE a.YearNum = 2025 GROUP BY 1
