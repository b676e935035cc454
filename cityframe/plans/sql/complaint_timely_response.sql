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
), kept AS (
  SELECT complaint_id, received, CAST(year(received) AS INTEGER) AS year, lower(product) AS product,
         lower(company) AS company, state, timely
  FROM parsed WHERE product IS NOT NULL AND company IS NOT NULL AND received IS NOT NULL
)
SELECT company, year, CAST(count(*) AS BIGINT) AS complaints,
  CAST(count(*) FILTER (WHERE timely = 'Yes') AS BIGINT) AS timely,
  CAST(count(*) FILTER (WHERE timely = 'No') AS BIGINT) AS untimely,
  CASE WHEN count(*) FILTER (WHERE timely IN ('Yes', 'No')) > 0
    THEN 100.0 * count(*) FILTER (WHERE timely = 'Yes') / count(*) FILTER (WHERE timely IN ('Yes', 'No')) END AS timely_pct
FROM kept GROUP BY company, year
