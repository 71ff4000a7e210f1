SELECT s.office, s.job,
       COALESCE(CAST(SUM(CASE WHEN f.kind = 'mission' THEN f.kg END) AS DOUBLE) / 1000, 0.0) AS mission_t,
       COALESCE(CAST(SUM(CASE WHEN f.kind = 'materiel_informatique' THEN f.kg END) AS DOUBLE) / 1000, 0.0) AS equipment_t
FROM fact f JOIN staff s ON f.person_id = s.person_id
WHERE f.kind IN ('mission', 'materiel_informatique')
GROUP BY s.office, s.job
