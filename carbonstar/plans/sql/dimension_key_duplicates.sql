SELECT 'personnel' AS dimension, person_id AS key_value, COUNT(*) AS copies,
       COUNT(DISTINCT (person_id, office, job, birth_date)) AS distinct_rows
FROM personnel GROUP BY person_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'mission', mission_id, COUNT(*),
       COUNT(DISTINCT (mission_id, mission_type, destination, transport, distance_km, purpose))
FROM mission GROUP BY mission_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'materiel', equipment_id, COUNT(*), COUNT(DISTINCT (equipment_id, equipment_type, model))
FROM materiel GROUP BY equipment_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'calendar', date_id, COUNT(*), COUNT(DISTINCT (date_id, emission_date))
FROM calendar GROUP BY date_id HAVING COUNT(*) > 1
