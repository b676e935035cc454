WITH c AS (
  SELECT *, trim(date_received) AS t FROM complaints
), parsed AS (
  SELECT *, CASE
      WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?')
        THEN try_cast(substr(t, 1, 10) AS DATE)
      WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?')
        THEN try_cast(regexp_extract(t, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{4})', 1) || '-' ||
                      lpad(regexp_extract(t, '^([0-9]{1,2})/', 1), 2, '0') || '-' ||
                      lpad(regexp_extract(t, '^[0-9]{1,2}/([0-9]{1,2})/', 1), 2, '0') AS DATE)
    END AS received
  FROM c
)
SELECT date_received, any_value(received) AS received, CAST(year(any_value(received)) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS rows
FROM parsed GROUP BY date_received
