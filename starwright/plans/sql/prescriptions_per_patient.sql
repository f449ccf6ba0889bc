SELECT SKProductID, YearMonth, sum(TotalPrescriptionsCnt)::BIGINT AS Prescriptions, sum(TotalPatientsCnt)::BIGINT AS Patients,
  CASE WHEN sum(TotalPatientsCnt) = 0 THEN NULL ELSE sum(TotalPrescriptionsCnt)::DOUBLE / sum(TotalPatientsCnt)::DOUBLE END AS PerPatient
FROM agg_prescription_monthly GROUP BY SKProductID, YearMonth
