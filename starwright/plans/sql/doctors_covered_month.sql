WITH m AS (SELECT SKProductID, YearNum, YearMonth, sum(DoctorCnt) AS c FROM agg_visit_monthly GROUP BY ALL)
SELECT SKProductID, YearMonth AS Period, c::BIGINT AS DoctorsCovered FROM m
UNION ALL
SELECT SKProductID, YearNum::VARCHAR, CASE WHEN count(*) = 1 THEN sum(c) END::BIGINT FROM m GROUP BY SKProductID, YearNum
