SELECT CASE WHEN OrderDateKey = -1 THEN 'N/A' ELSE substr(OrderDateKey::VARCHAR, 1, 4) || '-' || substr(OrderDateKey::VARCHAR, 5, 2) END AS YearMonth,
  count(*)::BIGINT AS Lines,
  count(*) FILTER (WHERE NOT IsAmountConsistent)::BIGINT AS AmountInconsistent,
  count(*) FILTER (WHERE IsPeriodOutOfRange)::BIGINT AS PeriodOutOfRange,
  count(*) FILTER (WHERE IsSrcDuplicate)::BIGINT AS SrcDuplicates,
  count(*) FILTER (WHERE CurrencyKey <> 1)::BIGINT AS ForeignCurrency,
  count(*) FILTER (WHERE OrderStatusKey = -1)::BIGINT AS UnknownStatus,
  count(*) FILTER (WHERE ClientMapKey = -1)::BIGINT AS UnknownClient,
  count(*) FILTER (WHERE ProductMapKey = -1)::BIGINT AS UnknownProduct,
  count(*) FILTER (WHERE EmployeeMapKey = -1)::BIGINT AS UnknownRep,
  count(*) FILTER (WHERE WarehouseMapKey = -1)::BIGINT AS UnknownWarehouse,
  (count(*) FILTER (WHERE NOT IsAmountConsistent OR IsPeriodOutOfRange OR IsSrcDuplicate OR CurrencyKey <> 1
    OR OrderStatusKey = -1 OR ClientMapKey = -1 OR ProductMapKey = -1 OR EmployeeMapKey = -1 OR WarehouseMapKey = -1))::DOUBLE
    / count(*)::DOUBLE AS FlaggedShare
FROM fct_sales GROUP BY 1
