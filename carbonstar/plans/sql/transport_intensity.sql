SELECT m.transport, COUNT(*) AS trips,
       CAST(SUM(TRY_CAST(m.distance_km AS DECIMAL(18,3))) AS DOUBLE) AS km,
       CAST(SUM(f.kg) AS DOUBLE) / 1000 AS total_t,
       CAST(SUM(f.kg) AS DOUBLE) / CAST(SUM(TRY_CAST(m.distance_km AS DECIMAL(18,3))) AS DOUBLE) AS kg_per_km
FROM fact f JOIN trip m ON f.emission_id = m.mission_id
WHERE f.kind = 'mission' AND f.kg IS NOT NULL AND m.distance_km > 0
GROUP BY m.transport
