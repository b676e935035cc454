WITH ing AS (
  SELECT summons_number, CASE WHEN regexp_full_match(right(issue_date, 4), '[0-9]{4}') THEN CAST(right(issue_date, 4) AS INTEGER) END AS year, lower(violation_county) AS county,
         CAST(CASE lower(violation_county) WHEN 'man' THEN 1 WHEN 'mh' THEN 1 WHEN 'mn' THEN 1 WHEN 'newy' THEN 1 WHEN 'new' THEN 1 WHEN 'y' THEN 1 WHEN 'ny' THEN 1 WHEN 'bronx' THEN 2 WHEN 'bx' THEN 2 WHEN 'bk' THEN 3 WHEN 'k' THEN 3 WHEN 'king' THEN 3 WHEN 'kings' THEN 3 WHEN 'q' THEN 4 WHEN 'qn' THEN 4 WHEN 'qns' THEN 4 WHEN 'qu' THEN 4 WHEN 'queen' THEN 4 WHEN 'r' THEN 5 WHEN 'richmond' THEN 5 END AS INTEGER) AS borocode, lower(street_name) AS street,
         CASE WHEN regexp_full_match(trim(regexp_replace(house_number, '[-A-Za-z]', '', 'g')), '[0-9]+') THEN try_cast(trim(regexp_replace(house_number, '[-A-Za-z]', '', 'g')) AS INTEGER) END AS house_number
  FROM parking_tickets
  WHERE issue_date IS NOT NULL AND violation_county IS NOT NULL AND house_number IS NOT NULL AND street_name IS NOT NULL
),
addresses AS (
  SELECT borocode, street, house_number, CAST(count(*) FILTER (WHERE year = 2015) AS BIGINT) AS y2015, CAST(count(*) FILTER (WHERE year = 2016) AS BIGINT) AS y2016, CAST(count(*) FILTER (WHERE year = 2017) AS BIGINT) AS y2017, CAST(count(*) FILTER (WHERE year = 2018) AS BIGINT) AS y2018, CAST(count(*) FILTER (WHERE year = 2019) AS BIGINT) AS y2019, CAST(count(*) AS BIGINT) AS tickets FROM ing GROUP BY ALL
),
seg AS (
  SELECT physicalid, borocode, lower(st_label) AS st_label, lower(full_stree) AS full_stree,
         CASE WHEN regexp_full_match(trim(replace(l_low_hn, '-', '')), '[0-9]+') THEN try_cast(trim(replace(l_low_hn, '-', '')) AS INTEGER) END AS l_low, CASE WHEN regexp_full_match(trim(replace(l_high_hn, '-', '')), '[0-9]+') THEN try_cast(trim(replace(l_high_hn, '-', '')) AS INTEGER) END AS l_high,
         CASE WHEN regexp_full_match(trim(replace(r_low_hn, '-', '')), '[0-9]+') THEN try_cast(trim(replace(r_low_hn, '-', '')) AS INTEGER) END AS r_low, CASE WHEN regexp_full_match(trim(replace(r_high_hn, '-', '')), '[0-9]+') THEN try_cast(trim(replace(r_high_hn, '-', '')) AS INTEGER) END AS r_high
  FROM (SELECT DISTINCT * FROM street_segments)
),
sides AS (
  SELECT DISTINCT * FROM (
    SELECT physicalid, borocode, st_label AS street, 1 AS odd, l_low AS lo, l_high AS hi FROM seg
    UNION ALL SELECT physicalid, borocode, st_label, 0, r_low, r_high FROM seg
    UNION ALL SELECT physicalid, borocode, full_stree, 1, l_low, l_high FROM seg
    UNION ALL SELECT physicalid, borocode, full_stree, 0, r_low, r_high FROM seg
  ) WHERE street IS NOT NULL AND lo IS NOT NULL AND hi IS NOT NULL AND lo <= hi
),
matches AS (
  SELECT DISTINCT a.borocode, a.street, a.house_number, s.physicalid
  FROM addresses a JOIN sides s
    ON a.borocode = s.borocode AND a.street = s.street
   AND s.odd = CASE WHEN a.house_number % 2 = 0 THEN 0 ELSE 1 END
   AND a.house_number BETWEEN s.lo AND s.hi
), matched AS (
  SELECT m.physicalid, a.* FROM matches m JOIN addresses a USING (borocode, street, house_number)
)
SELECT borocode, street, house_number, physicalid, tickets FROM matched
