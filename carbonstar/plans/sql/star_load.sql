SELECT emission_id, person_id, date_id, kind, kg AS kg_co2e, recorded_at FROM fact
