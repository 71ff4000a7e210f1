WITH RECURSIVE visits AS (
  SELECT DISTINCT f.person_id, f.date_id, lower(nfc_normalize(trim(m.destination))) AS dest
  FROM fact f JOIN trip m ON f.emission_id = m.mission_id
  WHERE f.kind = 'mission' AND f.person_id IS NOT NULL AND f.date_id IS NOT NULL
    AND m.destination IS NOT NULL
), pairs AS (
  SELECT DISTINCT a.person_id AS src, b.person_id AS dst
  FROM visits a JOIN visits b ON a.date_id = b.date_id AND a.dest = b.dest
  WHERE a.person_id <> b.person_id
), reach(node, root) AS (
  SELECT src, src FROM pairs
  UNION
  SELECT p.dst, r.root FROM reach r JOIN pairs p ON p.src = r.node
), groups AS (
  SELECT node AS person_id, MIN(root) AS group_id FROM reach GROUP BY node
)
SELECT person_id, group_id, COUNT(*) OVER (PARTITION BY group_id) AS group_size FROM groups
