WITH ing AS (
  SELECT summons_number, CASE WHEN regexp_full_match(right(issue_date, 4), '[0-9]{4}') THEN CAST(right(issue_date, 4) AS INTEGER) END AS year, lower(violation_county) AS county,
         CAST(CASE lower(violation_county) WHEN 'man' THEN 1 WHEN 'mh' THEN 1 WHEN 'mn' THEN 1 WHEN 'newy' THEN 1 WHEN 'new' THEN 1 WHEN 'y' THEN 1 WHEN 'ny' THEN 1 WHEN 'bronx' THEN 2 WHEN 'bx' THEN 2 WHEN 'bk' THEN 3 WHEN 'k' THEN 3 WHEN 'king' THEN 3 WHEN 'kings' THEN 3 WHEN 'q' THEN 4 WHEN 'qn' THEN 4 WHEN 'qns' THEN 4 WHEN 'qu' THEN 4 WHEN 'queen' THEN 4 WHEN 'r' THEN 5 WHEN 'richmond' THEN 5 END AS INTEGER) AS borocode, lower(street_name) AS street,
         CASE WHEN regexp_full_match(trim(regexp_replace(house_number, '[-A-Za-z]', '', 'g')), '[0-9]+') THEN try_cast(trim(regexp_replace(house_number, '[-A-Za-z]', '', 'g')) AS INTEGER) END AS house_number
  FROM parking_tickets
  WHERE issue_date IS NOT NULL AND violation_county IS NOT NULL AND house_number IS NOT NULL AND street_name IS NOT NULL
)
SELECT borocode, street, CAST(count(*) FILTER (WHERE year = 2015) AS BIGINT) AS y2015, CAST(count(*) FILTER (WHERE year = 2016) AS BIGINT) AS y2016, CAST(count(*) FILTER (WHERE year = 2017) AS BIGINT) AS y2017, CAST(count(*) FILTER (WHERE year = 2018) AS BIGINT) AS y2018, CAST(count(*) FILTER (WHERE year = 2019) AS BIGINT) AS y2019, (-2 * count(*) FILTER (WHERE year = 2015) - count(*) FILTER (WHERE year = 2016) + count(*) FILTER (WHERE year = 2018) + 2 * count(*) FILTER (WHERE year = 2019)) / 10.0 AS ols_coef
FROM ing WHERE borocode IS NOT NULL AND year BETWEEN 2015 AND 2019 GROUP BY borocode, street
