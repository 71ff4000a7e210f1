WITH used AS (
  SELECT f.emission_id, f.recorded_at, m.transport, CAST(f.kg AS DOUBLE) / m.distance_km AS intensity
  FROM fact f JOIN trip m ON f.emission_id = m.mission_id
  WHERE f.kind = 'mission' AND f.kg IS NOT NULL AND m.distance_km > 0 AND m.transport IS NOT NULL
), ranked AS (
  SELECT transport, intensity,
         ROW_NUMBER() OVER (PARTITION BY transport ORDER BY intensity) AS pos,
         COUNT(*) OVER (PARTITION BY transport) AS n
  FROM used
), med AS (
  SELECT transport, MAX(intensity) AS m FROM ranked WHERE pos = CEIL(0.5 * n) GROUP BY transport
)
SELECT u.emission_id, u.recorded_at, u.transport, u.intensity, med.m AS median_intensity
FROM used u JOIN med ON u.transport = med.transport
WHERE u.intensity > 3 * med.m OR u.intensity < med.m / 3
