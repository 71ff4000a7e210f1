WITH rows AS (
  SELECT f.emission_id, f.recorded_at, m.transport, m.distance_km, f.kg,
         TRY_CAST(m.distance_km AS DECIMAL(18,3)) AS km
  FROM fact f JOIN trip m ON f.emission_id = m.mission_id
  WHERE f.kind = 'mission' AND m.distance_km > 0 AND m.transport IS NOT NULL
), beta AS (
  SELECT transport, CAST(SUM(kg * km) AS DOUBLE) / CAST(SUM(km * km) AS DOUBLE) AS beta
  FROM rows WHERE kg IS NOT NULL GROUP BY transport
)
SELECT r.emission_id, r.recorded_at, r.transport, r.distance_km, b.beta * r.distance_km AS kg_est
FROM rows r JOIN beta b ON r.transport = b.transport
WHERE r.kg IS NULL
