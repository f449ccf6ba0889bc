SELECT YearNum::INTEGER AS YearNum, sum(CaseCnt)::BIGINT AS Cases,
  coalesce(sum(CASE WHEN Seriousness IN ('Serious', 'Critical') THEN CaseCnt END), 0)::BIGINT AS SeriousCases,
  sum(FatalCnt)::BIGINT AS FatalCases, sum(LogicalErrorCnt)::BIGINT AS LogicalErrors
FROM agg_adverse_event_monthly GROUP BY 1
