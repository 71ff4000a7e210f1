WITH days AS (
  SELECT f.person_id, d.emission_date AS travel_date, COUNT(*) AS trips, SUM(f.kg) AS kg
  FROM fact f JOIN day d ON f.date_id = d.date_id
  WHERE f.kind = 'mission' AND f.person_id IS NOT NULL
  GROUP BY f.person_id, d.emission_date
), marked AS (
  SELECT *, CASE WHEN LAG(travel_date) OVER w IS NULL OR travel_date - LAG(travel_date) OVER w > 3 THEN 1 ELSE 0 END AS new_journey
  FROM days WINDOW w AS (PARTITION BY person_id ORDER BY travel_date)
), numbered AS (
  SELECT *, SUM(new_journey) OVER (PARTITION BY person_id ORDER BY travel_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS j
  FROM marked
)
SELECT person_id, MIN(travel_date) AS start_date, MAX(travel_date) AS end_date,
       SUM(trips) AS trips, COALESCE(CAST(SUM(kg) AS DOUBLE) / 1000, 0.0) AS total_t
FROM numbered GROUP BY person_id, j
