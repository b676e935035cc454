WITH d AS (
  SELECT CASE
      WHEN regexp_full_match(issue_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
        THEN try_cast(substr(issue_date, 7, 4) || '-' || substr(issue_date, 1, 2) || '-' || substr(issue_date, 4, 2) AS DATE)
      WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00\.000)?')
        THEN try_cast(substr(issue_date, 1, 10) AS DATE)
    END AS issued, CAST(loaded_at AS DATE) AS loaded
  FROM parking_tickets
)
SELECT CAST(year(issued) AS INTEGER) AS issue_year, CAST(count(*) AS BIGINT) AS tickets,
  CAST(count(*) FILTER (WHERE loaded - issued > 30) AS BIGINT) AS late_tickets,
  CAST(max(loaded - issued) AS INTEGER) AS max_lag_days
FROM d WHERE issued IS NOT NULL GROUP BY ALL
