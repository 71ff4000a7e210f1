WITH fact AS (
  SELECT emission_id, person_id, date_id, kind, amount_kg, recorded_at,
         COALESCE(regexp_full_match(trim(amount_kg), '-?[0-9]+(\.[0-9]+)?'), false) AS is_num,
         CASE WHEN regexp_full_match(trim(amount_kg), '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(trim(amount_kg) AS DECIMAL(18,6)) END AS kg
  FROM emission_fact
), staff AS (
  SELECT person_id, office, job,
         CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(birth_date AS DATE) END AS birth_date
  FROM personnel
), trip AS (
  SELECT mission_id, mission_type, destination, transport, distance_km, purpose FROM mission
), item AS (
  SELECT equipment_id, equipment_type, model FROM materiel
), day AS (
  SELECT date_id, TRY_CAST(substr(emission_date, 1, 10) AS DATE) AS emission_date FROM calendar
)
