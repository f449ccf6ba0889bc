WITH t AS (SELECT sum(TotalNetAmount) AS total,
  sum(CASE WHEN SKDateID = -1 THEN TotalNetAmount END) AS d, sum(CASE WHEN SKProductID = -1 THEN TotalNetAmount END) AS p,
  sum(CASE WHEN SKClientAccountID = -1 THEN TotalNetAmount END) AS c, sum(CASE WHEN SKEmployeeID = -1 THEN TotalNetAmount END) AS e,
  sum(CASE WHEN SKWarehouseID = -1 THEN TotalNetAmount END) AS w FROM agg_sales_daily),
u AS (SELECT 'date' AS Dimension, d AS u, total FROM t UNION ALL SELECT 'product', p, total FROM t
  UNION ALL SELECT 'client', c, total FROM t UNION ALL SELECT 'employee', e, total FROM t UNION ALL SELECT 'warehouse', w, total FROM t)
SELECT Dimension, coalesce(u, 0)::DECIMAL(38,4) AS UnknownAmount, coalesce(total, 0)::DECIMAL(38,4) AS TotalAmount,
  CASE WHEN coalesce(total, 0) = 0 THEN NULL ELSE coalesce(u, 0)::DOUBLE / total::DOUBLE END AS Share FROM u
