WITH monthly AS (
  SELECT s.office, strftime(d.emission_date, '%Y-%m') AS month, SUM(f.kg) AS kg
  FROM fact f
  JOIN staff s ON f.person_id = s.person_id
  JOIN day d ON f.date_id = d.date_id
  WHERE f.kind IN ('mission', 'materiel_informatique')
  GROUP BY s.office, month
)
SELECT office, month,
       COALESCE(CAST(kg AS DOUBLE) / 1000, 0.0) AS month_t,
       COALESCE(CAST(SUM(kg) OVER (PARTITION BY office, substr(month, 1, 4) ORDER BY month
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 1000, 0.0) AS ytd_t
FROM monthly
