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
), counts AS (
  SELECT company,
    CAST(count(*) FILTER (WHERE year = 2015) AS BIGINT) AS y2015, CAST(count(*) FILTER (WHERE year = 2016) AS BIGINT) AS y2016,
    CAST(count(*) FILTER (WHERE year = 2017) AS BIGINT) AS y2017, CAST(count(*) FILTER (WHERE year = 2018) AS BIGINT) AS y2018,
    CAST(count(*) FILTER (WHERE year = 2019) AS BIGINT) AS y2019
  FROM kept WHERE year BETWEEN 2015 AND 2019 GROUP BY company
)
SELECT *, (-2 * y2015 - y2016 + y2018 + 2 * y2019) / 10.0 AS ols_coef FROM counts
