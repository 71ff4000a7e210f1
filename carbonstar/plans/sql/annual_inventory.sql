SELECT office, year, coalesce(sum(kg) FILTER (kind = 'mission'), 0)::DOUBLE / 1000 AS mission_t,
       coalesce(sum(kg) FILTER (kind <> 'mission'), 0)::DOUBLE / 1000 AS equipment_t, coalesce(sum(kg), 0)::DOUBLE / 1000 AS total_t,
       count(*) AS emissions, count(*) - count(kg) AS unmeasured
FROM (
  SELECT f.kind, f.kg, year(d.emission_date) AS year, p.office
  FROM (SELECT * FROM fact WHERE kind IN ('mission', 'materiel_informatique')
        QUALIFY row_number() OVER (PARTITION BY kind, emission_id ORDER BY recorded_at DESC) = 1) f
  LEFT JOIN day d ON f.date_id = d.date_id
  LEFT JOIN (SELECT person_id, CASE WHEN count(DISTINCT nullif(upper(trim(office, ' ')), '')) = 1 THEN max(nullif(upper(trim(office, ' ')), '')) END AS office
             FROM personnel GROUP BY person_id) p ON f.person_id = p.person_id
)
GROUP BY office, year
