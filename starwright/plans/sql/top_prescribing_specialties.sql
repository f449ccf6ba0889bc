WITH g AS (SELECT Specialty, sum(TotalPrescriptionsCnt) AS Prescriptions FROM agg_prescription_monthly GROUP BY 1)
SELECT row_number() OVER (ORDER BY Prescriptions DESC, Specialty)::INTEGER AS Rank, Specialty, Prescriptions::BIGINT AS Prescriptions
FROM g ORDER BY Prescriptions DESC, Specialty LIMIT 5
