WITH per AS (SELECT SKProductID, sum(VisitCnt) AS Visits, sum(NetAmount) AS NetSales FROM agg_promo_effect_monthly
  WHERE YearNum = 2025 AND SKProductID <> -1 GROUP BY 1)
SELECT per.SKProductID, coalesce(p.ProductName, 'N/A') AS ProductName, per.Visits::BIGINT AS Visits, per.NetSales::DECIMAL(38,4) AS NetSales
FROM per LEFT JOIN gold_dim_product p ON p.SKProductID = per.SKProductID
WHERE per.Visits > (SELECT avg(Visits::DOUBLE) FROM per) AND per.NetSales::DOUBLE < (SELECT avg(NetSales::DOUBLE) FROM per)
