WITH d AS (
  SELECT CAST(CASE lower(violation_county) WHEN 'man' THEN 1 WHEN 'mh' THEN 1 WHEN 'mn' THEN 1 WHEN 'newy' THEN 1 WHEN 'new' THEN 1 WHEN 'y' THEN 1 WHEN 'ny' THEN 1 WHEN 'bronx' THEN 2 WHEN 'bx' THEN 2 WHEN 'bk' THEN 3 WHEN 'k' THEN 3 WHEN 'king' THEN 3 WHEN 'kings' THEN 3 WHEN 'q' THEN 4 WHEN 'qn' THEN 4 WHEN 'qns' THEN 4 WHEN 'qu' THEN 4 WHEN 'queen' THEN 4 WHEN 'r' THEN 5 WHEN 'richmond' THEN 5 END AS INTEGER) AS borocode, CASE
      WHEN regexp_full_match(issue_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
        THEN try_cast(substr(issue_date, 7, 4) || '-' || substr(issue_date, 1, 2) || '-' || substr(issue_date, 4, 2) AS DATE)
      WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_cast(issue_date AS DATE)
    END AS issue_day, loaded_at
  FROM parking_tickets
)
SELECT borocode, issue_day, CAST(count(*) AS BIGINT) AS tickets FROM d
WHERE borocode IS NOT NULL AND issue_day IS NOT NULL AND loaded_at <= CAST(issue_day AS TIMESTAMP) + INTERVAL 30 DAY
GROUP BY ALL
