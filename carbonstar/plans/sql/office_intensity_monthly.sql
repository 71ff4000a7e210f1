SELECT m.office, m.month, o.employees, m.total_t, m.total_t / o.employees AS t_per_employee
FROM (
  SELECT s.office, strftime(d.emission_date, '%Y-%m') AS month,
         COALESCE(CAST(SUM(f.kg) AS DOUBLE) / 1000, 0.0) AS total_t
  FROM fact f
  JOIN staff s ON f.person_id = s.person_id
  JOIN day d ON f.date_id = d.date_id
  WHERE f.kind IN ('mission', 'materiel_informatique') AND s.office IN {LISTED_OFFICES}
  GROUP BY s.office, month
) m
JOIN (SELECT office, COUNT(DISTINCT person_id) AS employees FROM staff GROUP BY office) o ON m.office = o.office
