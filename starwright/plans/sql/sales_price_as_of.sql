WITH so AS (SELECT * FROM (SELECT *, trim(order_line_id) AS item, row_number() OVER (PARTITION BY trim(order_line_id) ORDER BY row_id) AS rn
  FROM sales_orders) WHERE rn = 1 AND order_date IS NOT NULL),
pv AS (SELECT * FROM (SELECT *, trim(product_id) AS pid, row_number() OVER (PARTITION BY trim(product_id), updated_at ORDER BY row_id DESC) AS rn
  FROM products) WHERE rn = 1),
pw AS (SELECT pid, updated_at AS vstart, lead(updated_at) OVER (PARTITION BY pid ORDER BY updated_at) AS vend, base_price_uah, rx_otc FROM pv)
SELECT so.item AS ItemId, trim(so.product_id) AS ProductId, so.order_date AS OrderDate, pw.base_price_uah AS ListPrice,
  pw.rx_otc AS RxOtc, pw.vstart AS VersionStart
FROM so LEFT JOIN pw ON pw.pid = trim(so.product_id) AND pw.vstart <= so.order_date::TIMESTAMP
  AND (pw.vend IS NULL OR so.order_date::TIMESTAMP < pw.vend)
