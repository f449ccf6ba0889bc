SELECT v.SKEmployeeID, coalesce(e.EmployeeName, 'N/A') AS EmployeeName, sum(v.VisitCnt)::BIGINT AS Visits,
  sum(v.TotalSamplesQty)::BIGINT AS Samples
FROM agg_visit_monthly v LEFT JOIN gold_dim_employee e ON e.SKEmployeeID = v.SKEmployeeID WHERE v.YearNum = 2025 GROUP BY 1, 2
