WITH stats AS (
  SELECT s.office, i.equipment_type, COUNT(*) AS n, SUM(f.kg) AS kg
  FROM fact f
  JOIN staff s ON f.person_id = s.person_id
  LEFT JOIN item i ON f.emission_id = i.equipment_id
  WHERE f.kind = 'materiel_informatique' AND s.office IN {LISTED_OFFICES}
  GROUP BY s.office, i.equipment_type
), ranked AS (
  SELECT office, equipment_type, n,
         ROW_NUMBER() OVER (PARTITION BY office ORDER BY n DESC, equipment_type ASC NULLS LAST) AS rb,
         ROW_NUMBER() OVER (PARTITION BY office ORDER BY kg DESC NULLS LAST, equipment_type ASC NULLS LAST) AS re
  FROM stats
)
SELECT office,
       MAX(CASE WHEN rb = 1 THEN equipment_type END) AS most_bought_type,
       MAX(CASE WHEN rb = 1 THEN n END) AS purchases,
       MAX(CASE WHEN re = 1 THEN equipment_type END) AS top_emitting_type
FROM ranked
GROUP BY office
