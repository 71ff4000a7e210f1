WITH rows AS (
  SELECT strftime(d.emission_date, '%Y-%m') AS month, f.kind,
         epoch_us(f.recorded_at) AS at_us,
         (d.emission_date - DATE '1970-01-01') * 86400000000 AS day_us
  FROM fact f JOIN day d ON f.date_id = d.date_id
  WHERE f.kind IN ('mission', 'materiel_informatique')
)
SELECT month, kind, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE at_us < day_us) AS ahead,
       COUNT(*) FILTER (WHERE at_us >= day_us AND at_us < day_us + 31 * 86400000000) AS on_time,
       COUNT(*) FILTER (WHERE at_us >= day_us + 31 * 86400000000) AS late
FROM rows GROUP BY month, kind
