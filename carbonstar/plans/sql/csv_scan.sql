SELECT CAST(emission_id AS VARCHAR) AS emission_id,
       CAST(person_id AS VARCHAR) AS person_id,
       CAST(date_id AS VARCHAR) AS date_id,
       NULLIF(kind, '') AS kind,
       NULLIF(amount_kg, '') AS amount_kg
FROM emission_fact
