WITH yearly AS (
  SELECT s.office, CAST(year(d.emission_date) AS INTEGER) AS year,
         COALESCE(CAST(SUM(f.kg) AS DOUBLE) / 1000, 0.0) AS total_t
  FROM fact f
  JOIN staff s ON f.person_id = s.person_id
  JOIN day d ON f.date_id = d.date_id
  GROUP BY s.office, year
)
SELECT y.office, y.year, y.total_t, p.total_t AS prev_t,
       y.total_t - p.total_t AS change_t,
       CASE WHEN p.total_t <> 0 THEN (y.total_t - p.total_t) / p.total_t END AS pct_change
FROM yearly y
LEFT JOIN yearly p ON p.office IS NOT DISTINCT FROM y.office AND p.year = y.year - 1
