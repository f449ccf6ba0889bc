WITH d AS (SELECT * FROM (VALUES
  ('source_system', -1, '-1', 'N/A', NULL, false, false, false), ('source_system', 1, '1', 'PharmaERP', NULL, false, false, false),
  ('currency', -1, 'N/A', 'N/A', NULL, false, false, false), ('currency', 1, 'UAH', 'грн', NULL, false, false, false),
  ('currency', 2, 'USD', 'usd', NULL, false, false, false), ('currency', 3, 'EUR', 'eur', NULL, false, false, false),
  ('atc_class', -1, '?', 'N/A', NULL, false, false, false),
  ('atc_class', 1, 'A', 'Alimentary tract and metabolism', NULL, false, false, false),
  ('atc_class', 2, 'B', 'Blood and blood forming organs', NULL, false, false, false),
  ('atc_class', 3, 'C', 'Cardiovascular system', NULL, false, false, false),
  ('atc_class', 4, 'D', 'Dermatologicals', NULL, false, false, false),
  ('atc_class', 5, 'G', 'Genito-urinary system and sex hormones', NULL, false, false, false),
  ('atc_class', 6, 'H', 'Systemic hormonal preparations', NULL, false, false, false),
  ('atc_class', 7, 'J', 'Antiinfectives for systemic use', NULL, false, false, false),
  ('atc_class', 8, 'L', 'Antineoplastic and immunomodulating agents', NULL, false, false, false),
  ('atc_class', 9, 'M', 'Musculo-skeletal system', NULL, false, false, false),
  ('atc_class', 10, 'N', 'Nervous system', NULL, false, false, false),
  ('atc_class', 11, 'P', 'Antiparasitic products', NULL, false, false, false),
  ('atc_class', 12, 'R', 'Respiratory system', NULL, false, false, false),
  ('atc_class', 13, 'S', 'Sensory organs', NULL, false, false, false),
  ('atc_class', 14, 'V', 'Various', NULL, false, false, false),
  ('movement_type', -1, 'N/A', 'N/A', 0, false, false, false), ('movement_type', 1, 'IN', 'Прихід', 1, false, false, false),
  ('movement_type', 2, 'OUT', 'Видача', -1, false, false, false), ('movement_type', 3, 'TRANSFER', 'Переміщення', 0, false, false, false),
  ('movement_type', 4, 'WRITEOFF', 'Списання', -1, false, false, false),
  ('order_status', -1, 'N/A', 'N/A', NULL, false, false, false), ('order_status', 1, 'NEW', 'Нове', NULL, false, false, false),
  ('order_status', 2, 'CONFIRMED', 'Підтверджене', NULL, false, false, false),
  ('order_status', 3, 'SHIPPED', 'Відвантажене', NULL, true, false, false),
  ('order_status', 4, 'DELIVERED', 'Доставлене', NULL, true, false, false),
  ('order_status', 5, 'CANCELLED', 'Скасоване', NULL, false, false, true),
  ('order_status', 6, 'RETURN', 'Повернення', NULL, false, true, false))
  t(domain, key_id, code, name, sign, is_sale, is_return, is_cancelled)),
c AS (SELECT 'currency' AS domain, CurrencyKey AS k, count(*) AS n FROM fct_sales GROUP BY 2
  UNION ALL SELECT 'order_status', OrderStatusKey, count(*) FROM fct_sales GROUP BY 2
  UNION ALL SELECT 'atc_class', AtcClassKey, count(*) FROM dim_product WHERE ProductKey <> -1 GROUP BY 2
  UNION ALL SELECT 'movement_type', coalesce(r.MovementTypeKey, -1), count(*) FROM fct_inventory_movement f
    LEFT JOIN ref_movement_type r ON r.MapKey = f.MovementTypeMapKey GROUP BY 2)
SELECT d.domain, d.key_id::BIGINT AS key_id, d.code, d.name, d.sign::INTEGER AS sign, d.is_sale, d.is_return, d.is_cancelled,
  CASE WHEN d.domain = 'source_system' THEN NULL ELSE coalesce(c.n, 0) END::BIGINT AS source_rows
FROM d LEFT JOIN c ON c.domain = d.domain AND c.k = d.key_id
