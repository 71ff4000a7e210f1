WITH totals AS (
  SELECT s.office, SUM(f.kg) AS kg
  FROM fact f
  JOIN day d ON f.date_id = d.date_id
  JOIN staff s ON f.person_id = s.person_id
  WHERE d.emission_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  GROUP BY s.office
)
SELECT office, CAST(kg AS DOUBLE) / 1000 AS total_t,
       (CAST(kg AS DOUBLE) / 1000) / (CAST(SUM(kg) OVER () AS DOUBLE) / 1000) AS share
FROM totals
