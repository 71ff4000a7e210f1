WITH v AS (
  SELECT m.mission_type, CAST(f.kg AS DOUBLE) AS kg
  FROM fact f JOIN trip m ON f.emission_id = m.mission_id
  WHERE f.kind = 'mission'
), n AS (
  SELECT mission_type, COUNT(kg) AS n FROM v GROUP BY mission_type
), r AS (
  SELECT mission_type, kg,
         ROW_NUMBER() OVER (PARTITION BY mission_type ORDER BY kg) AS pos,
         COUNT(*) OVER (PARTITION BY mission_type) AS cnt
  FROM v WHERE kg IS NOT NULL
)
SELECT n.mission_type, n.n,
       MAX(CASE WHEN r.pos = CEIL(0.5 * r.cnt) THEN r.kg END) AS p50_kg,
       MAX(CASE WHEN r.pos = CEIL(0.9 * r.cnt) THEN r.kg END) AS p90_kg
FROM n LEFT JOIN r ON r.mission_type IS NOT DISTINCT FROM n.mission_type
GROUP BY n.mission_type, n.n
