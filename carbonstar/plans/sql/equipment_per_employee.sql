SELECT s.office,
       COUNT(DISTINCT s.person_id) AS employees,
       COUNT(f.person_id) AS purchases,
       CAST(COUNT(f.person_id) AS DOUBLE) / COUNT(DISTINCT s.person_id) AS purchases_per_employee
FROM staff s
LEFT JOIN fact f ON f.person_id = s.person_id AND f.kind = 'materiel_informatique'
WHERE s.office IN {LISTED_OFFICES}
GROUP BY s.office
