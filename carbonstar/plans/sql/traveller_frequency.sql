WITH per AS (
  SELECT person_id, COUNT(*) AS trips FROM fact
  WHERE kind = 'mission' AND person_id IS NOT NULL GROUP BY person_id
)
SELECT trips, COUNT(*) AS persons FROM per GROUP BY trips
