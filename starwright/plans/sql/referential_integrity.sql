WITH rels AS (
  SELECT 'sales_orders.customer_id -> customers' AS rel, customer_id AS k, customer_id IN (SELECT customer_id FROM customers) AS ok FROM sales_orders
  UNION ALL SELECT 'sales_orders.product_id -> products', product_id, product_id IN (SELECT product_id FROM products) FROM sales_orders
  UNION ALL SELECT 'sales_orders.warehouse_id -> warehouses', warehouse_id, warehouse_id IN (SELECT warehouse_id FROM warehouses) FROM sales_orders
  UNION ALL SELECT 'sales_orders.employee_id -> employees', employee_id, employee_id IN (SELECT employee_id FROM employees) FROM sales_orders
  UNION ALL SELECT 'inventory_movements.warehouse_id -> warehouses', warehouse_id, warehouse_id IN (SELECT warehouse_id FROM warehouses) FROM inventory_movements
  UNION ALL SELECT 'inventory_movements.product_id -> products', product_id, product_id IN (SELECT product_id FROM products) FROM inventory_movements
  UNION ALL SELECT 'doctor_visits.doctor_id -> doctors', doctor_id, doctor_id IN (SELECT doctor_id FROM doctors) FROM doctor_visits
  UNION ALL SELECT 'doctor_visits.employee_id -> employees', employee_id, employee_id IN (SELECT employee_id FROM employees) FROM doctor_visits
  UNION ALL SELECT 'prescriptions.doctor_id -> doctors', doctor_id, doctor_id IN (SELECT doctor_id FROM doctors) FROM prescriptions
  UNION ALL SELECT 'adverse_events.product_id -> products', product_id, product_id IN (SELECT product_id FROM products) FROM adverse_events
  UNION ALL SELECT 'adverse_events.reporter_doctor_id -> doctors', reporter_doctor_id, reporter_doctor_id IN (SELECT doctor_id FROM doctors) FROM adverse_events
  UNION ALL SELECT 'warehouses.owner_customer_id -> customers', owner_customer_id, owner_customer_id IN (SELECT customer_id FROM customers) FROM warehouses
  UNION ALL SELECT 'employees.manager_id -> employees', manager_id, manager_id IN (SELECT employee_id FROM employees) FROM employees)
SELECT rel AS Relationship, count(*)::BIGINT AS TotalRows, count(*) FILTER (WHERE k IS NULL)::BIGINT AS NullKeys,
  count(*) FILTER (WHERE k IS NOT NULL AND NOT ok)::BIGINT AS OrphanRows,
  CASE WHEN count(*) = 0 THEN NULL ELSE round(100.0 * count(*) FILTER (WHERE k IS NOT NULL AND NOT ok) / count(*), 2) END::DECIMAL(5,2) AS OrphanPct
FROM rels GROUP BY rel
