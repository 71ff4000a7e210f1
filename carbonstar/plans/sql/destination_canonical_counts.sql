SELECT lower(nfc_normalize(trim(m.destination))) AS destination_key,
       COUNT(*) AS trips, CAST(SUM(f.kg) AS DOUBLE) / 1000 AS total_t,
       COUNT(DISTINCT m.destination) AS spellings
FROM fact f JOIN trip m ON f.emission_id = m.mission_id
WHERE f.kind = 'mission'
GROUP BY destination_key
