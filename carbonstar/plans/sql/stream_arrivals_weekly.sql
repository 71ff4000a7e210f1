WITH rows AS (
  SELECT kind, is_num, epoch_us(recorded_at) // 86400000000 AS d FROM fact
)
SELECT to_timestamp((d - ((d + 3) % 7)) * 86400) AS week_start, kind,
       COUNT(*) AS rows, COUNT(*) FILTER (WHERE is_num) AS valid
FROM rows GROUP BY week_start, kind
