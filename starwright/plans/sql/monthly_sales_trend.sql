SELECT YearMonth, sum(TotalNetAmount)::DECIMAL(38,4) AS NetSales, sum(ReturnNetAmount)::DECIMAL(38,4) AS ReturnNetAmount
FROM agg_sales_monthly WHERE YearNum = 2025 GROUP BY YearMonth
