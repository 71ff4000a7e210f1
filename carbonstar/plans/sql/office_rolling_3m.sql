WITH monthly AS (
  SELECT s.office, strftime(d.emission_date, '%Y-%m') AS month, SUM(f.kg) AS kg
  FROM fact f
  JOIN staff s ON f.person_id = s.person_id
  JOIN day d ON f.date_id = d.date_id
  WHERE f.kind IN ('mission', 'materiel_informatique')
  GROUP BY s.office, month
), indexed AS (
  SELECT *, CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) - 1 AS m FROM monthly
)
SELECT a.office, a.month,
       COALESCE(CAST(a.kg AS DOUBLE) / 1000, 0.0) AS month_t,
       COALESCE(CAST(SUM(b.kg) AS DOUBLE) / 1000, 0.0) / 3.0 AS avg_3m
FROM indexed a
JOIN indexed b ON b.office IS NOT DISTINCT FROM a.office AND b.m BETWEEN a.m - 2 AND a.m
GROUP BY a.office, a.month, a.kg
