WITH employee AS (
  SELECT person_id, CASE WHEN count(DISTINCT office) = 1 THEN min(office) END AS office, CASE WHEN count(DISTINCT job) = 1 THEN min(job) END AS job
  FROM (
    SELECT person_id, nullif(upper(trim(office, ' ')), '') AS office,
           coalesce(CASE lower(trim(job, ' ')) WHEN 'business executive' THEN 'Business Executive' WHEN 'data engineer' THEN 'Data Engineer'
                    WHEN 'economist' THEN 'Economist' WHEN 'hrd' THEN 'HRD' END, nullif(lower(trim(job, ' ')), '')) AS job
    FROM personnel
  ) GROUP BY person_id
), goal AS (
  SELECT mission_id, CASE WHEN count(DISTINCT lower(nfc_normalize(trim(destination)))) = 1 THEN min(lower(nfc_normalize(trim(destination)))) END AS destination
  FROM trip GROUP BY mission_id
), t3 AS (
  SELECT f.person_id, office, job, destination, kg
  FROM (SELECT * FROM fact WHERE kind = 'mission' QUALIFY row_number() OVER (PARTITION BY emission_id ORDER BY recorded_at DESC) = 1) f
  LEFT JOIN employee e ON e.person_id = f.person_id LEFT JOIN goal ON mission_id = emission_id WHERE f.person_id IS NOT NULL
), g3 AS (
  SELECT office, job, destination, count(DISTINCT person_id) AS n, count(*) AS trips, sum(kg) AS kg FROM t3 GROUP BY ALL
), t2 AS (
  SELECT t3.* FROM t3 JOIN g3 ON t3.office IS NOT DISTINCT FROM g3.office AND t3.job IS NOT DISTINCT FROM g3.job AND t3.destination IS NOT DISTINCT FROM g3.destination WHERE n < 5
), g2 AS (SELECT office, job, count(DISTINCT person_id) AS n, count(*) AS trips, sum(kg) AS kg FROM t2 GROUP BY ALL
), t1 AS (
  SELECT t2.* FROM t2 JOIN g2 ON t2.office IS NOT DISTINCT FROM g2.office AND t2.job IS NOT DISTINCT FROM g2.job WHERE n < 5
), g1 AS (SELECT office, count(DISTINCT person_id) AS n, count(*) AS trips, sum(kg) AS kg FROM t1 GROUP BY ALL
), t0 AS (SELECT t1.* FROM t1 JOIN g1 ON t1.office IS NOT DISTINCT FROM g1.office WHERE n < 5
), g0 AS (SELECT count(DISTINCT person_id) AS n, count(*) AS trips, sum(kg) AS kg FROM t0)
SELECT level, office, job, destination, n AS travellers, trips, coalesce(kg, 0)::DOUBLE / 1000 AS total_t
FROM (
  SELECT 3 AS level, * FROM g3 UNION ALL SELECT 2, office, job, NULL, n, trips, kg FROM g2
  UNION ALL SELECT 1, office, NULL, NULL, n, trips, kg FROM g1 UNION ALL SELECT 0, NULL, NULL, NULL, n, trips, kg FROM g0
) WHERE n >= 5
