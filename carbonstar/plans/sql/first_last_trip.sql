SELECT f.person_id, MIN(d.emission_date) AS first_trip, MAX(d.emission_date) AS last_trip,
       COUNT(*) AS trips, COUNT(DISTINCT d.emission_date) AS travel_days
FROM fact f JOIN day d ON f.date_id = d.date_id
WHERE f.kind = 'mission' AND f.person_id IS NOT NULL
GROUP BY f.person_id
