WITH rows AS (
  SELECT strftime(d.emission_date, '%Y-%m') AS month,
         epoch_us(f.recorded_at) >= ((d.emission_date - DATE '1970-01-01') + 46) * 86400000000 AS late
  FROM fact f JOIN day d ON f.date_id = d.date_id
  WHERE f.kind = 'mission'
)
SELECT month, COUNT(*) FILTER (WHERE NOT late) AS missions, COUNT(*) FILTER (WHERE late) AS late
FROM rows GROUP BY month
