WITH days AS (
  SELECT f.person_id, d.emission_date AS travel_date, COUNT(*) AS trips
  FROM fact f JOIN day d ON f.date_id = d.date_id
  WHERE f.kind = 'mission' AND f.person_id IS NOT NULL
  GROUP BY f.person_id, d.emission_date
)
SELECT person_id, travel_date, trips,
       CAST(travel_date - LAG(travel_date) OVER (PARTITION BY person_id ORDER BY travel_date) AS INTEGER) AS days_since_prev
FROM days
