WITH known AS (
  SELECT lower(nfc_normalize(trim(destination))) AS k, count(DISTINCT mission_id) AS n FROM trip WHERE destination IS NOT NULL GROUP BY k
), typed AS (
  SELECT lower(nfc_normalize(trim(city))) AS t, count(*) AS stays FROM hotel_stay WHERE city IS NOT NULL GROUP BY t
  HAVING t NOT IN (SELECT k FROM known)
), at_t AS (SELECT t, unnest(range(1, length(t) + 1)) AS i FROM typed
), at_k AS (SELECT k, unnest(range(1, length(k) + 1)) AS i FROM known
), near AS (
  SELECT t, k FROM at_t JOIN known ON substr(t, 1, i - 1) || substr(t, i + 1) = k
  UNION SELECT t, k FROM at_k JOIN typed ON substr(k, 1, i - 1) || substr(k, i + 1) = t
  UNION SELECT t, k FROM at_t JOIN at_k USING (i) WHERE substr(t, 1, i - 1) = substr(k, 1, i - 1) AND substr(t, i + 1) = substr(k, i + 1)
  UNION SELECT t, k FROM at_t JOIN known ON substr(t, 1, i - 1) || substr(t, i + 1, 1) || substr(t, i, 1) || substr(t, i + 2) = k
), best AS (
  SELECT t, count(*) OVER (PARTITION BY t) AS candidates, k, row_number() OVER (PARTITION BY t ORDER BY n DESC, k) AS place
  FROM near JOIN known USING (k)
)
SELECT typed.t AS typed, stays, coalesce(candidates, 0) AS candidates, k AS suggestion
FROM typed LEFT JOIN best ON best.t = typed.t AND place = 1
