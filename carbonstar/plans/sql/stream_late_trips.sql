SELECT emission_id, person_id, date_id, kg AS kg_co2e, recorded_at, mission_type, destination, transport, distance_km
FROM fact JOIN trip ON mission_id = emission_id WHERE kind = 'mission'
