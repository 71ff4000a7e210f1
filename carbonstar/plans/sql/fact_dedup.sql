SELECT DISTINCT emission_id, person_id, date_id, kind, amount_kg, recorded_at FROM emission_fact
