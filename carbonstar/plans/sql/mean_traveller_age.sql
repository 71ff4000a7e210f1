WITH ages AS (
  SELECT CAST(floor((d.emission_date - s.birth_date) / 365.25) AS BIGINT) AS age
  FROM fact f
  JOIN trip m ON f.emission_id = m.mission_id
  JOIN day d ON f.date_id = d.date_id
  JOIN staff s ON f.person_id = s.person_id
  WHERE f.kind = 'mission'
    AND m.mission_type IN ('Vocational Training')
    AND d.emission_date BETWEEN DATE '2024-07-01' AND DATE '2024-09-30'
), stats AS (
  SELECT SUM(age) AS s, COUNT(age) AS n FROM ages
)
SELECT CASE WHEN n > 0
            THEN sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100.0
            ELSE 0.0 END AS avg_age
FROM stats
