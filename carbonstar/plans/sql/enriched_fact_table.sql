SELECT f.emission_id, f.kind, f.person_id, f.date_id, f.kg AS kg_co2e, f.recorded_at,
       s.office, s.job, s.birth_date, d.emission_date,
       m.mission_type, m.destination, m.transport, m.distance_km,
       i.equipment_type
FROM fact f
LEFT JOIN staff s ON f.person_id = s.person_id
LEFT JOIN day d ON f.date_id = d.date_id
LEFT JOIN trip m ON f.emission_id = m.mission_id AND f.kind = 'mission'
LEFT JOIN item i ON f.emission_id = i.equipment_id AND f.kind = 'materiel_informatique'
WHERE f.kind IN ('mission', 'materiel_informatique')
