WITH r AS (
  SELECT CAST(CASE lower(violation_county) WHEN 'man' THEN 1 WHEN 'mh' THEN 1 WHEN 'mn' THEN 1 WHEN 'newy' THEN 1 WHEN 'new' THEN 1 WHEN 'y' THEN 1 WHEN 'ny' THEN 1 WHEN 'bronx' THEN 2 WHEN 'bx' THEN 2 WHEN 'bk' THEN 3 WHEN 'k' THEN 3 WHEN 'king' THEN 3 WHEN 'kings' THEN 3 WHEN 'q' THEN 4 WHEN 'qn' THEN 4 WHEN 'qns' THEN 4 WHEN 'qu' THEN 4 WHEN 'queen' THEN 4 WHEN 'r' THEN 5 WHEN 'richmond' THEN 5 END AS INTEGER) AS borocode, CASE WHEN regexp_full_match(right(issue_date, 4), '[0-9]{4}') THEN CAST(right(issue_date, 4) AS INTEGER) END AS year, violation_code FROM parking_tickets
), c AS (
  SELECT borocode, year, violation_code, count(*) AS n FROM r
  WHERE borocode IS NOT NULL AND year IS NOT NULL AND violation_code IS NOT NULL GROUP BY ALL
)
SELECT borocode, year, CAST(sum(n) AS BIGINT) AS total_tickets, CAST(count(*) AS BIGINT) AS codes,
       CAST(round_even(max(n) * 100.0 / sum(n), 0) AS INTEGER) AS top_share_pct
FROM c GROUP BY borocode, year
