SELECT COALESCE(CAST(SUM(f.kg) AS DOUBLE) / 1000, 0.0) AS impact_t
FROM fact f
JOIN item i ON f.emission_id = i.equipment_id
JOIN staff s ON f.person_id = s.person_id
JOIN day d ON f.date_id = d.date_id
WHERE f.kind = 'materiel_informatique'
  AND i.equipment_type = 'PC fixe sans ecran'
  AND s.office IN ('PARIS', 'NEWYORK') AND s.job IN ('Data Engineer')
  AND d.emission_date BETWEEN DATE '2024-05-01' AND DATE '2024-09-30'
