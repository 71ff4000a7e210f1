SELECT m.destination,
       COUNT(*) FILTER (WHERE m.mission_type = 'Vocational Training') AS vocational_training,
       COUNT(*) FILTER (WHERE m.mission_type = 'Conference') AS conference,
       COUNT(*) FILTER (WHERE m.mission_type = 'Business Meeting') AS business_meeting,
       COUNT(*) FILTER (WHERE m.mission_type = 'Development') AS development,
       COUNT(*) FILTER (WHERE m.mission_type = 'Team Meeting') AS team_meeting,
       COUNT(*) FILTER (WHERE m.mission_type IS NULL OR m.mission_type NOT IN
                        ('Vocational Training', 'Conference', 'Business Meeting', 'Development', 'Team Meeting')) AS other,
       COUNT(*) AS total
FROM fact f JOIN trip m ON f.emission_id = m.mission_id
WHERE f.kind = 'mission'
GROUP BY m.destination
