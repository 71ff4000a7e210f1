WITH a AS (
  SELECT s.office, CAST(SUM(f.kg) AS DOUBLE) / 1000 AS t
  FROM fact f JOIN day d ON f.date_id = d.date_id JOIN staff s ON f.person_id = s.person_id
  WHERE d.emission_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
  GROUP BY s.office
), b AS (
  SELECT s.office, CAST(SUM(f.kg) AS DOUBLE) / 1000 AS t
  FROM fact f JOIN day d ON f.date_id = d.date_id JOIN staff s ON f.person_id = s.person_id
  WHERE d.emission_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  GROUP BY s.office
)
SELECT COALESCE(a.office, b.office) AS office, a.t AS a_t, b.t AS b_t,
       COALESCE(b.t, 0.0) - COALESCE(a.t, 0.0) AS delta_t
FROM a FULL OUTER JOIN b ON a.office IS NOT DISTINCT FROM b.office
