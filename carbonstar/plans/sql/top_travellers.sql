WITH per AS (
  SELECT s.office, f.person_id, COUNT(*) AS trips, CAST(SUM(f.kg) AS DOUBLE) / 1000 AS total_t
  FROM fact f JOIN staff s ON f.person_id = s.person_id
  WHERE f.kind = 'mission' AND s.office IN {LISTED_OFFICES}
  GROUP BY s.office, f.person_id
), ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY office ORDER BY total_t DESC NULLS LAST, person_id ASC) AS INTEGER) AS rank
  FROM per
)
SELECT office, rank, person_id, trips, total_t FROM ranked WHERE rank <= 10
