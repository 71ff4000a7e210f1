WITH rows AS (
  SELECT s.office, m.transport, m.distance_km, f.kg, TRY_CAST(m.distance_km AS DECIMAL(18,3)) AS km
  FROM fact f
  JOIN trip m ON f.emission_id = m.mission_id
  JOIN staff s ON f.person_id = s.person_id
  WHERE f.kind = 'mission' AND f.kg IS NOT NULL AND m.distance_km > 0
), per_office AS (
  SELECT office,
         COUNT(*) FILTER (WHERE transport = 'PLANE' AND distance_km <= 800.0) AS shiftable_trips,
         SUM(kg) FILTER (WHERE transport = 'PLANE' AND distance_km <= 800.0) AS plane_kg,
         SUM(km) FILTER (WHERE transport = 'PLANE' AND distance_km <= 800.0) AS plane_km,
         SUM(kg) FILTER (WHERE transport = 'TRAIN') AS train_kg,
         SUM(km) FILTER (WHERE transport = 'TRAIN') AS train_km
  FROM rows GROUP BY office
), rated AS (
  SELECT *, CAST(SUM(train_kg) OVER () AS DOUBLE) / CAST(SUM(train_km) OVER () AS DOUBLE) AS rate
  FROM per_office
)
SELECT office, shiftable_trips,
       CAST(plane_kg AS DOUBLE) / 1000 AS current_t,
       rate * CAST(plane_km AS DOUBLE) / 1000.0 AS shifted_t,
       CAST(plane_kg AS DOUBLE) / 1000 - rate * CAST(plane_km AS DOUBLE) / 1000.0 AS saved_t
FROM rated WHERE shiftable_trips > 0
