SELECT i.SKWarehouseID, coalesce(w.WarehouseName, 'N/A') AS WarehouseName, sum(i.QtyWriteOff)::BIGINT AS WrittenOff
FROM agg_inventory_monthly i LEFT JOIN gold_dim_warehouse w ON w.SKWarehouseID = i.SKWarehouseID WHERE i.YearNum = 2025 GROUP BY 1, 2
