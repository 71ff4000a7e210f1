WITH totals AS (
  SELECT m.destination, SUM(f.kg) AS kg
  FROM fact f JOIN trip m ON f.emission_id = m.mission_id
  WHERE f.kind = 'mission'
  GROUP BY m.destination
  HAVING SUM(f.kg) IS NOT NULL
), ordered AS (
  SELECT destination, kg,
         ROW_NUMBER() OVER (ORDER BY kg DESC, destination ASC NULLS LAST) AS position,
         SUM(kg) OVER (ORDER BY kg DESC, destination ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
         SUM(kg) OVER () AS total
  FROM totals
), shares AS (
  SELECT *, CAST(run AS DOUBLE) / CAST(total AS DOUBLE) AS cum_share FROM ordered
), cutoff AS (
  SELECT COALESCE(MIN(position) FILTER (WHERE cum_share >= 0.8), MAX(position)) AS last FROM shares
)
SELECT CAST(position AS INTEGER) AS position, destination, CAST(kg AS DOUBLE) / 1000 AS total_t, cum_share
FROM shares, cutoff
WHERE position <= cutoff.last
