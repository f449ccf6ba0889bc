WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY target_month, employee_id, doctor_id ORDER BY updated_at DESC, row_id DESC) AS rn
  FROM visit_targets) WHERE rn = 1),
pm AS (SELECT strftime(target_month, '%Y-%m') AS ym, employee_id, coalesce(sum(planned_visits), 0) AS planned FROM t GROUP BY 1, 2),
dv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY row_id) AS rn FROM doctor_visits) WHERE rn = 1),
done AS (SELECT strftime(visit_date, '%Y-%m') AS ym, employee_id, count(*) AS n FROM dv
  WHERE visit_date IS NOT NULL AND duration_min IS NOT NULL GROUP BY 1, 2),
le AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC, row_id DESC) AS rn FROM employees) WHERE rn = 1)
SELECT pm.ym AS YearMonth, pm.employee_id AS EmployeeId, le.full_name AS EmployeeName, pm.planned::BIGINT AS PlannedVisits,
  coalesce(d.n, 0)::BIGINT AS CompletedVisits,
  CASE WHEN pm.planned = 0 THEN NULL ELSE round(coalesce(d.n, 0)::DECIMAL(20,0) * 100 / pm.planned, 1) END::DECIMAL(10,1) AS ExecutionPct
FROM pm JOIN le ON le.employee_id = pm.employee_id LEFT JOIN done d ON d.ym = pm.ym AND d.employee_id = pm.employee_id
