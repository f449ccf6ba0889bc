SELECT v.SKProductID, coalesce(p.ProductName, 'N/A') AS ProductName, sum(v.TotalSamplesQty)::BIGINT AS Samples
FROM agg_visit_monthly v LEFT JOIN gold_dim_product p ON p.SKProductID = v.SKProductID GROUP BY 1, 2
