SELECT person_id, equipment_type, purchase_date, purchases,
       CAST(datediff('month', before, purchase_date)
            - CASE WHEN day(purchase_date) < day(before) THEN 1 ELSE 0 END AS INTEGER) AS months_since_prev
FROM (
  SELECT *, LAG(purchase_date) OVER (PARTITION BY person_id, equipment_type ORDER BY purchase_date) AS before
  FROM (
    SELECT f.person_id, i.equipment_type, d.emission_date AS purchase_date, COUNT(DISTINCT f.emission_id) AS purchases
    FROM (
      SELECT *, ROW_NUMBER() OVER (PARTITION BY emission_id ORDER BY recorded_at DESC) AS rn
      FROM emission_fact WHERE kind = 'materiel_informatique'
    ) f
    JOIN (SELECT equipment_id, lower(trim(equipment_type)) AS equipment_type FROM item) i ON f.emission_id = i.equipment_id
    JOIN day d ON f.date_id = d.date_id
    WHERE f.rn = 1 AND f.person_id IS NOT NULL AND i.equipment_type IS NOT NULL
    GROUP BY f.person_id, i.equipment_type, d.emission_date
  )
)
