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
  SELECT product, company, count(*) AS complaints FROM kept GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY complaints DESC, company ASC) AS rank FROM counts
)
SELECT product,
  max(company) FILTER (WHERE rank = 1) AS company_1, CAST(max(complaints) FILTER (WHERE rank = 1) AS BIGINT) AS complaints_1,
  max(company) FILTER (WHERE rank = 2) AS company_2, CAST(max(complaints) FILTER (WHERE rank = 2) AS BIGINT) AS complaints_2,
  max(company) FILTER (WHERE rank = 3) AS company_3, CAST(max(complaints) FILTER (WHERE rank = 3) AS BIGINT) AS complaints_3
FROM ranked GROUP BY product
