SELECT s.office, f.kind, CAST(year(d.emission_date) AS INTEGER) AS year,
       CAST(bit_count(GROUPING(s.office, f.kind, CAST(year(d.emission_date) AS INTEGER))) AS INTEGER) AS level,
       COUNT(*) AS rows, CAST(SUM(f.kg) AS DOUBLE) / 1000 AS total_t
FROM fact f
JOIN staff s ON f.person_id = s.person_id
JOIN day d ON f.date_id = d.date_id
GROUP BY ROLLUP (s.office, f.kind, CAST(year(d.emission_date) AS INTEGER))
