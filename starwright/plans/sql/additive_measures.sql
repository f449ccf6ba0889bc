SELECT m.YearMonth,
  (SELECT sum(TotalNetAmount) FROM agg_sales_monthly s WHERE s.YearMonth = m.YearMonth)::DECIMAL(38,4) AS SalesAmount,
  (SELECT sum(TotalQty) FROM agg_sales_monthly s WHERE s.YearMonth = m.YearMonth)::BIGINT AS Packs,
  (SELECT sum(ReturnNetAmount) FROM agg_sales_monthly s WHERE s.YearMonth = m.YearMonth)::DECIMAL(38,4) AS ReturnsAmount,
  (SELECT sum(TotalNetAmount) FROM agg_sales_daily d WHERE d.SKDateID <> -1
     AND substr(d.SKDateID::VARCHAR, 1, 4) || '-' || substr(d.SKDateID::VARCHAR, 5, 2) = m.YearMonth)::DECIMAL(38,4) AS DailySalesAmount,
  (SELECT sum(VisitCnt) FROM agg_visit_monthly v WHERE v.YearMonth = m.YearMonth)::BIGINT AS Visits,
  (SELECT sum(TotalPrescriptionsCnt) FROM agg_prescription_monthly p WHERE p.YearMonth = m.YearMonth)::BIGINT AS Prescriptions,
  (SELECT sum(QtyWriteOff) FROM agg_inventory_monthly i WHERE i.YearMonth = m.YearMonth)::BIGINT AS WrittenOff,
  (SELECT sum(CaseCnt) FROM agg_adverse_event_monthly a WHERE a.YearMonth = m.YearMonth)::BIGINT AS AeCases
FROM (SELECT YearMonth FROM agg_sales_monthly UNION
      SELECT substr(SKDateID::VARCHAR, 1, 4) || '-' || substr(SKDateID::VARCHAR, 5, 2) FROM agg_sales_daily WHERE SKDateID <> -1 UNION
      SELECT YearMonth FROM agg_visit_monthly UNION SELECT YearMonth FROM agg_prescription_monthly UNION
      SELECT YearMonth FROM agg_inventory_monthly UNION SELECT YearMonth FROM agg_adverse_event_monthly) m
