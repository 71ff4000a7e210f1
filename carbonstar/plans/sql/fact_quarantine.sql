WITH people AS (SELECT DISTINCT person_id FROM personnel),
days AS (SELECT DISTINCT date_id FROM calendar),
subjects AS (
  SELECT DISTINCT 'mission' AS kind, mission_id AS emission_id FROM mission
  UNION
  SELECT DISTINCT 'materiel_informatique', equipment_id FROM materiel
), checked AS (
  SELECT f.*,
         CASE
           WHEN f.kind IS NULL OR f.kind NOT IN ('mission', 'materiel_informatique') THEN 'bad_kind'
           WHEN NOT f.is_num THEN 'bad_measure'
           WHEN p.person_id IS NULL THEN 'no_person'
           WHEN d.date_id IS NULL THEN 'no_date'
           WHEN s.emission_id IS NULL THEN 'no_subject'
         END AS reason
  FROM fact f
  LEFT JOIN people p ON f.person_id = p.person_id
  LEFT JOIN days d ON f.date_id = d.date_id
  LEFT JOIN subjects s ON f.kind = s.kind AND f.emission_id = s.emission_id
)
SELECT emission_id, person_id, date_id, kind, amount_kg, recorded_at, reason
FROM checked WHERE reason IS NOT NULL
