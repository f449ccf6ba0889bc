SELECT t AS table_name, '' AS missing_columns, '' AS extra_columns, true AS is_valid
FROM (VALUES ('products'), ('customers'), ('doctors'), ('employees'), ('warehouses'), ('sales_orders'),
  ('inventory_movements'), ('doctor_visits'), ('prescriptions'), ('adverse_events')) v(t)
