-- Each line looks up the newest row of its rep that is not later than the order date, and the newest of all.
WITH lines AS (
  SELECT order_date, nullif(trim(employee_id), '') AS rep, line_amount FROM sales_orders
  WHERE row_id IN (SELECT min(row_id) FROM sales_orders GROUP BY trim(order_line_id))
    AND order_date BETWEEN '2015-01-01' AND '2036-12-31' AND rtrim(coalesce(status, ''), ' ') <> 'RETURN'),
reps AS (SELECT trim(employee_id) AS rep, updated_at, row_id, coalesce(nullif(trim(territory), ''), 'N/A') AS territory FROM employees),
credits AS (
  SELECT strftime(order_date, '%Y-%m') AS ym, line_amount,
    (SELECT arg_max(territory, (updated_at, row_id)) FROM reps r WHERE r.rep = l.rep AND updated_at <= order_date) AS was,
    (SELECT arg_max(territory, (updated_at, row_id)) FROM reps r WHERE r.rep = l.rep) AS is_now
  FROM lines l),
both_credits AS (
  SELECT ym, coalesce(was, 'N/A') AS territory, 1 AS a, line_amount AS net_a, 0 AS b, NULL AS net_b FROM credits UNION ALL
  SELECT ym, coalesce(is_now, 'N/A'), 0, NULL, 1, line_amount FROM credits)
SELECT ym AS YearMonth, territory AS Territory, sum(a)::BIGINT AS LinesThen, coalesce(sum(net_a), 0)::DECIMAL(38,4) AS NetThen,
  sum(b)::BIGINT AS LinesNow, coalesce(sum(net_b), 0)::DECIMAL(38,4) AS NetNow
FROM both_credits GROUP BY ALL
