SELECT violation_county, lower(violation_county) AS county_key, CAST(CASE lower(violation_county) WHEN 'man' THEN 1 WHEN 'mh' THEN 1 WHEN 'mn' THEN 1 WHEN 'newy' THEN 1 WHEN 'new' THEN 1 WHEN 'y' THEN 1 WHEN 'ny' THEN 1 WHEN 'bronx' THEN 2 WHEN 'bx' THEN 2 WHEN 'bk' THEN 3 WHEN 'k' THEN 3 WHEN 'king' THEN 3 WHEN 'kings' THEN 3 WHEN 'q' THEN 4 WHEN 'qn' THEN 4 WHEN 'qns' THEN 4 WHEN 'qu' THEN 4 WHEN 'queen' THEN 4 WHEN 'r' THEN 5 WHEN 'richmond' THEN 5 END AS INTEGER) AS borocode,
  CAST(count(*) AS BIGINT) AS tickets FROM parking_tickets GROUP BY violation_county
