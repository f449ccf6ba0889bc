SELECT 'run-0001' AS TechExecutorRunID, 'run-0001' AS TechProcessorRunID,
  TIMESTAMP '2026-01-01 08:00:00' AS TechProcessingDateTime, TIMESTAMP '2026-01-01 08:00:00' AS TechBusinessDateTime, *
FROM sales_orders
