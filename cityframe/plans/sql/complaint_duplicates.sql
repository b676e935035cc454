WITH d AS (
  SELECT *, count(*) AS c FROM complaints WHERE complaint_id IS NOT NULL GROUP BY ALL
)
SELECT complaint_id, CAST(sum(c) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions
FROM d GROUP BY complaint_id HAVING sum(c) >= 2
