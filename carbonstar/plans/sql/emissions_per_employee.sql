SELECT office, employees, total_t, total_t / employees AS t_per_employee
FROM (
  SELECT s.office,
         COUNT(DISTINCT s.person_id) AS employees,
         COALESCE(CAST(SUM(CASE WHEN f.kind = 'mission' THEN f.kg END) AS DOUBLE) / 1000, 0.0)
         + COALESCE(CAST(SUM(CASE WHEN f.kind = 'materiel_informatique' THEN f.kg END) AS DOUBLE) / 1000, 0.0) AS total_t
  FROM staff s
  LEFT JOIN fact f ON f.person_id = s.person_id AND f.kind IN ('mission', 'materiel_informatique')
  WHERE s.office IN {LISTED_OFFICES}
  GROUP BY s.office
)
