SELECT i.equipment_type, CAST(year(d.emission_date) AS INTEGER) AS year,
       COUNT(*) AS purchases, CAST(SUM(f.kg) AS DOUBLE) / 1000 AS total_t
FROM fact f
JOIN day d ON f.date_id = d.date_id
LEFT JOIN item i ON f.emission_id = i.equipment_id
WHERE f.kind = 'materiel_informatique'
GROUP BY i.equipment_type, year
