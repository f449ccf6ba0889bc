WITH d AS (SELECT substr(SKDateID::VARCHAR, 1, 4) AS y, substr(SKDateID::VARCHAR, 1, 4) || '-' || substr(SKDateID::VARCHAR, 5, 2) AS ym,
  SKClientAccountID FROM agg_sales_daily WHERE SKDateID <> -1)
SELECT ym AS Period, count(DISTINCT SKClientAccountID)::BIGINT AS BuyingClients FROM d GROUP BY ym
UNION ALL SELECT y, count(DISTINCT SKClientAccountID)::BIGINT FROM d GROUP BY y
UNION ALL SELECT 'ALL', count(DISTINCT SKClientAccountID)::BIGINT FROM d HAVING count(*) > 0
