SELECT m.destination, COUNT(*) AS trips, CAST(SUM(f.kg) AS DOUBLE) / 1000 AS total_t
FROM fact f JOIN trip m ON f.emission_id = m.mission_id
WHERE f.kind = 'mission'
GROUP BY m.destination
