WITH rows AS (
  SELECT f.person_id, f.kg,
         CAST(floor(CAST(floor((d.emission_date - s.birth_date) / 365.25) AS BIGINT) / 10) * 10 AS BIGINT) AS band
  FROM fact f
  JOIN staff s ON f.person_id = s.person_id
  JOIN day d ON f.date_id = d.date_id
  WHERE f.kind = 'mission'
)
SELECT band, COUNT(*) AS trips, COUNT(DISTINCT person_id) AS travellers, CAST(SUM(kg) AS DOUBLE) / 1000 AS total_t
FROM rows GROUP BY band
