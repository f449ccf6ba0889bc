WITH so AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_line_id ORDER BY row_id) AS rn FROM sales_orders) WHERE rn = 1),
lp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, row_id DESC) AS rn FROM products) WHERE rn = 1)
SELECT (year(so.order_date) * 100 + month(so.order_date))::INTEGER AS YearMonth, lp.brand_name AS Brand,
  sum(so.quantity)::BIGINT AS Units, sum(so.line_amount)::DECIMAL(38,4) AS NetAmount
FROM so JOIN lp ON lp.product_id = so.product_id WHERE so.order_date IS NOT NULL GROUP BY 1, 2
