SELECT emission_id, person_id, date_id, nullif(kind, '') AS kind, kg AS kg_co2e FROM fact
