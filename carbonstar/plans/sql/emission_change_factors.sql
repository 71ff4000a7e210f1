WITH used AS (
  SELECT s.office, year(d.emission_date) AS year, coalesce(t.transport, '(none)') AS transport, count(*)::DOUBLE AS n, sum(t.distance_km) AS km, sum(f.kg)::DOUBLE AS kg
  FROM fact f JOIN trip t ON f.emission_id = t.mission_id JOIN staff s ON f.person_id = s.person_id JOIN day d ON f.date_id = d.date_id
  WHERE f.kind = 'mission' AND f.kg IS NOT NULL AND t.distance_km > 0 AND isfinite(t.distance_km) AND s.office IN {LISTED_OFFICES}
  GROUP BY ALL
), total AS (
  SELECT office, year, sum(n) AS n, sum(km) AS km, sum(kg) AS kg FROM used GROUP BY ALL
), pair AS (
  SELECT a.office, a.year, a.n, a.km, a.kg, b.n AS n0, b.km AS km0, b.kg AS kg0 FROM total a JOIN total b ON a.office = b.office AND a.year = b.year + 1
), mix AS (
  SELECT p.office, p.year, coalesce(u.km, 0) / any_value(p.km) AS s, coalesce(v.km, 0) / any_value(p.km0) AS s0,
         coalesce(u.kg / u.km, v.kg / v.km) AS i, coalesce(v.kg / v.km, u.kg / u.km) AS i0
  FROM pair p CROSS JOIN (SELECT DISTINCT transport FROM used) k
  LEFT JOIN used u ON u.office = p.office AND u.year = p.year AND u.transport = k.transport
  LEFT JOIN used v ON v.office = p.office AND v.year = p.year - 1 AND v.transport = k.transport
  GROUP BY p.office, p.year, k.transport, u.km, v.km, u.kg, v.kg
), sums AS (
  SELECT office, year, sum(s0 * i0) AS usual, sum((s - s0) * i0) AS shifted, sum(s * (i - i0)) AS changed FROM mix GROUP BY office, year
)
SELECT p.office, p.year::INT AS year, (kg - kg0) / 1000 AS change_t, (n - n0) * km0 / n0 * usual / 1000 AS trips_t,
       n * (km / n - km0 / n0) * usual / 1000 AS distance_t, km * shifted / 1000 AS transport_t, km * changed / 1000 AS intensity_t
FROM pair p JOIN sums USING (office, year)
