WITH version AS (
  SELECT DISTINCT kind, emission_id, recorded_at, date_id, coalesce(kg, 0) AS kg FROM fact WHERE kind IN ('mission', 'materiel_informatique')
), held AS (
  SELECT v.*, year(d.emission_date) AS year,
         make_timestamp(year(d.emission_date) + 1, 1, 1, 0, 0, 0) + INTERVAL 31 DAY AS closes
  FROM (SELECT * FROM version QUALIFY row_number() OVER (PARTITION BY kind, emission_id ORDER BY recorded_at DESC) = 1) v
  JOIN day d ON v.date_id = d.date_id
), both_versions AS (
  SELECT h.kind, h.year, h.kg, h.recorded_at, max(v.recorded_at) AS published_at, arg_max(v.kg, v.recorded_at) AS published
  FROM held h LEFT JOIN version v ON h.kind = v.kind AND h.emission_id = v.emission_id AND v.recorded_at::TIMESTAMP < h.closes
  GROUP BY h.kind, h.emission_id, h.year, h.kg, h.recorded_at
)
SELECT kind, year::INT AS year, coalesce(sum(published), 0)::DOUBLE / 1000 AS published_t,
       coalesce(sum(kg) FILTER (published_at IS NULL), 0)::DOUBLE / 1000 AS late_t, count(*) FILTER (published_at IS NULL) AS late,
       coalesce(sum(kg - published) FILTER (published_at <> recorded_at), 0)::DOUBLE / 1000 AS corrected_t,
       count(*) FILTER (published_at <> recorded_at) AS corrected, sum(kg)::DOUBLE / 1000 AS current_t
FROM both_versions GROUP BY kind, year
