SELECT m.mission_type, CAST(SUM(f.kg) AS DOUBLE) / 1000 AS total_t
FROM fact f
JOIN trip m ON f.emission_id = m.mission_id
JOIN staff s ON f.person_id = s.person_id
JOIN day d ON f.date_id = d.date_id
WHERE f.kind = 'mission'
  AND s.office IN ('PARIS', 'LONDON', 'BERLIN') AND s.job IN ('Business Executive')
  AND d.emission_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
GROUP BY m.mission_type
ORDER BY total_t DESC NULLS LAST, m.mission_type ASC NULLS LAST
LIMIT 3
