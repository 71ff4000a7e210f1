SELECT emission_id, person_id, date_id, kind, amount_kg, recorded_at
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY kind, emission_id ORDER BY recorded_at DESC) AS rn
  FROM emission_fact
)
WHERE rn = 1
