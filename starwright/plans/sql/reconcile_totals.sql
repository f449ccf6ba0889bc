WITH f AS (SELECT count(*)::DECIMAL(38,4) AS lines, sum(Qty)::DECIMAL(38,4) AS qty, sum(GrossAmount)::DECIMAL(38,4) AS gross,
  sum(DiscountAmount)::DECIMAL(38,4) AS discount, sum(NetAmount)::DECIMAL(38,4) AS net FROM fct_sales),
a AS (SELECT sum(OrderLineCnt)::DECIMAL(38,4) AS lines, sum(TotalQty)::DECIMAL(38,4) AS qty, sum(TotalGrossAmount)::DECIMAL(38,4) AS gross,
  sum(TotalDiscountAmount)::DECIMAL(38,4) AS discount, sum(TotalNetAmount)::DECIMAL(38,4) AS net FROM agg_sales_daily),
u AS (SELECT 'lines' AS Measure, f.lines AS FactTotal, a.lines AS AggTotal FROM f, a
  UNION ALL SELECT 'qty', f.qty, a.qty FROM f, a UNION ALL SELECT 'gross', f.gross, a.gross FROM f, a
  UNION ALL SELECT 'discount', f.discount, a.discount FROM f, a UNION ALL SELECT 'net', f.net, a.net FROM f, a)
SELECT Measure, FactTotal, AggTotal, (AggTotal - FactTotal)::DECIMAL(38,4) AS Difference, (AggTotal - FactTotal) = 0 AS IsBalanced FROM u
