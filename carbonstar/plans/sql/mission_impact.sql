SELECT COALESCE(CAST(SUM(f.kg) AS DOUBLE) / 1000, 0.0) AS impact_t
FROM fact f
JOIN trip m ON f.emission_id = m.mission_id
JOIN staff s ON f.person_id = s.person_id
JOIN day d ON f.date_id = d.date_id
WHERE f.kind = 'mission'
  AND m.mission_type IN ('Vocational Training')
  AND s.office IN ('LOSANGELES') AND s.job IN ('Business Executive')
  AND d.emission_date BETWEEN DATE '2024-07-01' AND DATE '2024-07-31'
