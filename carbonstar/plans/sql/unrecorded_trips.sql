WITH typo AS ({DESTINATION_TYPOS}
), stay AS (
  SELECT person_id, emission_date AS stay_date, coalesce(suggestion, city_key) AS place, max(nights) AS nights
  FROM (SELECT *, lower(nfc_normalize(trim(city))) AS city_key FROM hotel_stay) h
  JOIN day USING (date_id) LEFT JOIN typo ON typed = city_key
  WHERE emission_date IS NOT NULL GROUP BY ALL
), went AS (
  SELECT DISTINCT f.person_id, emission_date AS went_date, lower(nfc_normalize(trim(destination))) AS went_to
  FROM fact f JOIN day USING (date_id) LEFT JOIN trip ON mission_id = emission_id WHERE kind = 'mission'
)
SELECT person_id, stay_date, place, nights FROM stay
WHERE NOT EXISTS (
  SELECT 1 FROM went WHERE went.person_id = stay.person_id AND abs(went_date - stay_date) <= 2
  AND (went_to IS NULL OR place IS NULL OR went_to = place)
)
