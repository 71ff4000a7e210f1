WITH counts AS (
  SELECT s.office, strftime(d.emission_date, '%Y-%m') AS month, COUNT(*) AS n
  FROM fact f
  JOIN trip m ON f.emission_id = m.mission_id
  JOIN staff s ON f.person_id = s.person_id
  JOIN day d ON f.date_id = d.date_id
  WHERE f.kind = 'mission' AND s.office IN {LISTED_OFFICES}
  GROUP BY s.office, month
), bounds AS (
  SELECT MIN(month) AS first, MAX(month) AS last FROM counts
), months AS (
  SELECT strftime(g.m, '%Y-%m') AS month
  FROM bounds, generate_series(CAST(bounds.first || '-01' AS DATE), CAST(bounds.last || '-01' AS DATE), INTERVAL 1 MONTH) AS g(m)
), offices AS (
  SELECT * FROM (VALUES ('LOSANGELES'), ('PARIS'), ('LONDON'), ('NEWYORK'), ('SHANGHAI'), ('BERLIN')) AS o(office)
)
SELECT o.office, mo.month, COALESCE(c.n, 0) AS missions
FROM offices o CROSS JOIN months mo
LEFT JOIN counts c ON c.office = o.office AND c.month = mo.month
