WITH monthly AS (
  SELECT s.office,
         CAST(year(d.emission_date) AS INTEGER) * 12 + CAST(month(d.emission_date) AS INTEGER) - 1 - (2019 * 12) AS t,
         SUM(f.kg) AS kg
  FROM fact f
  JOIN staff s ON f.person_id = s.person_id
  JOIN day d ON f.date_id = d.date_id
  WHERE f.kind IN ('mission', 'materiel_informatique') AND s.office IN {LISTED_OFFICES}
  GROUP BY s.office, t
), fit AS (
  SELECT o.office,
         COALESCE(CAST(SUM(m.kg) AS DOUBLE), 0.0) AS sy,
         COALESCE(CAST(SUM(m.t * m.kg) AS DOUBLE), 0.0) AS sty
  FROM (SELECT DISTINCT office FROM staff WHERE office IN {LISTED_OFFICES}) o
  LEFT JOIN monthly m ON m.office = o.office AND m.t BETWEEN 0 AND 83
  GROUP BY o.office
), coef AS (
  SELECT office, sy, (CAST(84.0 AS DOUBLE) * sty - CAST(3486.0 AS DOUBLE) * sy) / CAST(4148340.0 AS DOUBLE) AS b
  FROM fit
), ahead AS (
  SELECT office, b, (sy - b * CAST(3486.0 AS DOUBLE)) / CAST(84.0 AS DOUBLE) AS a, g.t
  FROM coef, generate_series(84, 89) AS g(t)
)
SELECT office,
       printf('%04d-%02d', (t + 2019 * 12) // 12, (t + 2019 * 12) % 12 + 1) AS month,
       (a + b * CAST(t AS DOUBLE)) / 1000.0 AS forecast_t
FROM ahead
