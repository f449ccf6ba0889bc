-- Balances by summing all earlier movements anew for every pair and month-end.
WITH moves AS (
  SELECT warehouse_id, product_id, movement_date::DATE AS day, coalesce(quantity, 0) AS q, trim(movement_type) AS t
  FROM inventory_movements
  WHERE row_id IN (SELECT min(row_id) FROM inventory_movements GROUP BY movement_id)
    AND warehouse_id IS NOT NULL AND product_id IS NOT NULL AND movement_date::DATE BETWEEN '2015-01-01' AND '2036-12-31'),
pairs AS (SELECT warehouse_id, product_id, min(day) AS first_day FROM moves GROUP BY ALL),
ends AS (SELECT last_day(m)::DATE AS month_end FROM (
  SELECT unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH)) AS m FROM moves)),
sums AS (
  SELECT month_end, p.warehouse_id, p.product_id,
    sum(CASE WHEN t IN ('IN', 'Прихід') THEN q WHEN t IN ('OUT', 'Видача', 'WRITEOFF', 'Списання') THEN -q ELSE 0 END) AS held,
    sum(CASE WHEN t IN ('IN', 'Прихід') AND last_day(day) = month_end THEN q ELSE 0 END) AS received,
    sum(CASE WHEN t IN ('OUT', 'Видача') AND last_day(day) = month_end THEN q ELSE 0 END) AS sold
  FROM pairs p JOIN ends ON month_end >= first_day
  JOIN moves m ON m.warehouse_id = p.warehouse_id AND m.product_id = p.product_id AND m.day <= month_end GROUP BY ALL),
prices AS (SELECT DISTINCT ON (product_id) product_id, base_price_uah FROM products ORDER BY product_id, updated_at DESC, row_id DESC)
SELECT month_end AS SnapshotDate, warehouse_id AS WarehouseId, s.product_id AS ProductId, held::BIGINT AS QtyOnHand,
  received::BIGINT AS QtyReceived, sold::BIGINT AS QtySold, (held::BIGINT * base_price_uah)::DECIMAL(38,4) AS StockValue
FROM sums s LEFT JOIN prices p ON p.product_id = s.product_id
