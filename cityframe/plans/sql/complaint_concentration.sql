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
  SELECT lower(product) AS product, CAST(year(received) AS INTEGER) AS year, lower(company) AS company
  FROM parsed WHERE product IS NOT NULL AND company IS NOT NULL AND received IS NOT NULL
), per_company AS (
  SELECT product, year, company, count(*) AS n FROM kept GROUP BY ALL
)
SELECT product, year, CAST(sum(n) AS BIGINT) AS total_complaints, CAST(count(*) AS BIGINT) AS companies,
       CAST(round_even(max(n) * 100.0 / sum(n), 0) AS INTEGER) AS top_share_pct
FROM per_company GROUP BY product, year
