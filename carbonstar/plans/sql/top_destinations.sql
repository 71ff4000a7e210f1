SELECT m.destination, COUNT(*) AS missions
FROM fact f
JOIN trip m ON f.emission_id = m.mission_id
JOIN staff s ON f.person_id = s.person_id
JOIN day d ON f.date_id = d.date_id
WHERE f.kind = 'mission' AND s.office IN {LISTED_OFFICES}
GROUP BY m.destination
ORDER BY missions DESC, m.destination ASC NULLS LAST
LIMIT 5
