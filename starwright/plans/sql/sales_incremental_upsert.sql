WITH b AS (SELECT *, trim(order_line_id) AS item FROM sales_orders),
k1 AS (SELECT item, min(row_id) AS r, count(*) AS n FROM b WHERE updated_at < TIMESTAMP '2024-01-01' GROUP BY item),
k2 AS (SELECT item, min(row_id) AS r, count(*) AS n FROM b WHERE updated_at < TIMESTAMP '2025-01-01' GROUP BY item),
k3 AS (SELECT item, min(row_id) AS r, count(*) AS n FROM b GROUP BY item),
m1 AS (SELECT k1.item, k1.n, s.updated_at AS m FROM k1 JOIN sales_orders s ON s.row_id = k1.r),
m2 AS (SELECT k2.item, k2.n, s.updated_at AS m FROM k2 JOIN sales_orders s ON s.row_id = k2.r),
m3 AS (SELECT k3.item, k3.n, s.updated_at AS m FROM k3 JOIN sales_orders s ON s.row_id = k3.r),
w1 AS (SELECT coalesce(max(m), TIMESTAMP '1900-01-01') AS w FROM m1),
w2 AS (SELECT coalesce((SELECT max(m) FROM m2 WHERE m > (SELECT w FROM w1)), (SELECT w FROM w1)) AS w),
last_dup AS (
  SELECT m3.item, CASE
    WHEN m3.m > (SELECT w FROM w2) THEN m3.n > 1
    WHEN m2.m > (SELECT w FROM w1) THEN m2.n > 1
    ELSE m1.n > 1 END AS dup
  FROM m3 LEFT JOIN m2 ON m2.item = m3.item LEFT JOIN m1 ON m1.item = m3.item)
SELECT f.* REPLACE (d.dup AS IsSrcDuplicate) FROM fct_sales f JOIN last_dup d ON d.item = f.ItemId
