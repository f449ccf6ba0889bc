SELECT 'products' AS TableName, count(*)::BIGINT AS RowCnt, count(*) FILTER (WHERE row_id > 100000000000)::BIGINT AS NewRows, count(DISTINCT product_id)::BIGINT AS KeyCnt FROM products
UNION ALL SELECT 'customers', count(*), count(*) FILTER (WHERE row_id > 100000000000), count(DISTINCT customer_id) FROM customers
UNION ALL SELECT 'doctors', count(*), count(*) FILTER (WHERE row_id > 100000000000), count(DISTINCT doctor_id) FROM doctors
UNION ALL SELECT 'employees', count(*), count(*) FILTER (WHERE row_id > 100000000000), count(DISTINCT employee_id) FROM employees
UNION ALL SELECT 'warehouses', count(*), count(*) FILTER (WHERE row_id > 100000000000), count(DISTINCT warehouse_id) FROM warehouses
UNION ALL SELECT 'sales_orders', count(*), count(*) FILTER (WHERE row_id > 100000000000), count(DISTINCT order_line_id) FROM sales_orders
UNION ALL SELECT 'inventory_movements', count(*), count(*) FILTER (WHERE row_id > 100000000000), count(DISTINCT movement_id) FROM inventory_movements
UNION ALL SELECT 'doctor_visits', count(*), count(*) FILTER (WHERE row_id > 100000000000), count(DISTINCT visit_id) FROM doctor_visits
UNION ALL SELECT 'prescriptions', count(*), count(*) FILTER (WHERE row_id > 100000000000), count(DISTINCT prescription_id) FROM prescriptions
UNION ALL SELECT 'adverse_events', count(*), count(*) FILTER (WHERE row_id > 100000000000), count(DISTINCT ae_id) FROM adverse_events
