WITH im AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY movement_id ORDER BY row_id) AS rn FROM inventory_movements)
  WHERE rn = 1 AND movement_date IS NOT NULL AND warehouse_id IS NOT NULL AND product_id IS NOT NULL),
b AS (SELECT warehouse_id, product_id, sum(coalesce(quantity, 0) * CASE WHEN trim(movement_type) IN ('IN', 'Прихід') THEN 1
  WHEN trim(movement_type) IN ('OUT', 'Видача', 'WRITEOFF', 'Списання') THEN -1 ELSE 0 END) AS qty FROM im GROUP BY 1, 2),
lp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, row_id DESC) AS rn FROM products) WHERE rn = 1)
SELECT last_day((SELECT max(movement_date) FROM im))::DATE AS SnapshotDate, b.warehouse_id AS WarehouseId, b.product_id AS ProductId,
  b.qty::BIGINT AS QtyOnHand, (b.qty * lp.base_price_uah)::DECIMAL(38,4) AS StockValue
FROM b LEFT JOIN lp ON lp.product_id = b.product_id
