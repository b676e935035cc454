WITH d AS (
  SELECT *, count(*) AS c FROM parking_tickets WHERE summons_number IS NOT NULL GROUP BY ALL
)
SELECT summons_number, CAST(sum(c) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions
FROM d GROUP BY summons_number HAVING sum(c) >= 2
