WITH dv AS (SELECT *, coalesce(nullif(trim(activity_type), ''), 'N/A') AS t FROM (
  SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY row_id) AS rn FROM doctor_visits) WHERE rn = 1)
SELECT CASE WHEN t IN ('RoundTable', 'Symposium') THEN 'Group' ELSE 'Individual' END AS Category,
  CASE WHEN t = 'EDetailing' THEN 'Remote' ELSE 'Field' END AS Channel, t AS Type, count(*)::BIGINT AS Visits,
  count(duration_min)::BIGINT AS Completed, avg(duration_min::DOUBLE) AS AvgDurationMin
FROM dv GROUP BY 1, 2, 3
