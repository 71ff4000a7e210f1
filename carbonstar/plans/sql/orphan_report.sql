WITH people AS (SELECT DISTINCT person_id FROM personnel),
days AS (SELECT DISTINCT date_id FROM calendar),
subjects AS (
  SELECT DISTINCT 'mission' AS kind, mission_id AS emission_id FROM mission
  UNION
  SELECT DISTINCT 'materiel_informatique', equipment_id FROM materiel
), kinds AS (
  SELECT * FROM (VALUES ('mission'), ('materiel_informatique')) AS k(kind)
), counted AS (
  SELECT f.kind, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE p.person_id IS NULL) AS no_person,
         COUNT(*) FILTER (WHERE d.date_id IS NULL) AS no_date,
         COUNT(*) FILTER (WHERE s.emission_id IS NULL) AS no_subject
  FROM emission_fact f
  LEFT JOIN people p ON f.person_id = p.person_id
  LEFT JOIN days d ON f.date_id = d.date_id
  LEFT JOIN subjects s ON f.kind = s.kind AND f.emission_id = s.emission_id
  WHERE f.kind IN ('mission', 'materiel_informatique')
  GROUP BY f.kind
)
SELECT k.kind, COALESCE(c.rows, 0) AS rows, COALESCE(c.no_person, 0) AS no_person,
       COALESCE(c.no_date, 0) AS no_date, COALESCE(c.no_subject, 0) AS no_subject
FROM kinds k LEFT JOIN counted c ON c.kind = k.kind
