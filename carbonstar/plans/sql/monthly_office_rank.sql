WITH monthly AS (
  SELECT s.office, strftime(d.emission_date, '%Y-%m') AS month,
         COALESCE(CAST(SUM(f.kg) AS DOUBLE) / 1000, 0.0) AS month_t
  FROM fact f
  JOIN staff s ON f.person_id = s.person_id
  JOIN day d ON f.date_id = d.date_id
  WHERE s.office IN {LISTED_OFFICES}
  GROUP BY s.office, month
), ranked AS (
  SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY month ORDER BY month_t DESC) AS INTEGER) AS rank,
         CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) - 1 AS m
  FROM monthly
)
SELECT r.office, r.month, r.month_t, r.rank, p.rank AS prev_rank
FROM ranked r LEFT JOIN ranked p ON p.office = r.office AND p.m = r.m - 1
