WITH c AS (
  SELECT 'products versions' AS CheckName, count(*) AS n FROM products GROUP BY product_id HAVING count(*) > 1
  UNION ALL SELECT 'customers same edrpou', count(DISTINCT customer_id) FROM customers WHERE edrpou IS NOT NULL GROUP BY edrpou HAVING count(DISTINCT customer_id) > 1
  UNION ALL SELECT 'doctors same person', count(DISTINCT doctor_id) FROM doctors GROUP BY last_name, first_name, middle_name, city HAVING count(DISTINCT doctor_id) > 1
  UNION ALL SELECT 'sales duplicates', count(*) FROM sales_orders GROUP BY order_line_id HAVING count(*) > 1
  UNION ALL SELECT 'movement duplicates', count(*) FROM inventory_movements GROUP BY movement_id HAVING count(*) > 1
  UNION ALL SELECT 'visit duplicates', count(*) FROM doctor_visits GROUP BY visit_id HAVING count(*) > 1
  UNION ALL SELECT 'prescription duplicates', count(*) FROM prescriptions GROUP BY prescription_id HAVING count(*) > 1
  UNION ALL SELECT 'adverse event versions', count(*) FROM adverse_events GROUP BY ae_id HAVING count(*) > 1),
names AS (SELECT * FROM (VALUES ('products versions'), ('customers same edrpou'), ('doctors same person'), ('sales duplicates'),
  ('movement duplicates'), ('visit duplicates'), ('prescription duplicates'), ('adverse event versions')) t(CheckName))
SELECT names.CheckName, count(c.n)::BIGINT AS KeysAffected, sum(c.n)::BIGINT AS RowsAffected
FROM names LEFT JOIN c ON c.CheckName = names.CheckName GROUP BY names.CheckName
