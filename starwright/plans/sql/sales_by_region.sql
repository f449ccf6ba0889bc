SELECT Region, sum(TotalNetAmount)::DECIMAL(38,4) AS NetSales FROM agg_sales_monthly WHERE YearMonth = '2025-11' GROUP BY Region
