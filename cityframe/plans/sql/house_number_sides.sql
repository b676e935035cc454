SELECT house_number, CASE WHEN regexp_full_match(trim(regexp_replace(house_number, '[-A-Za-z]', '', 'g')), '[0-9]+') THEN try_cast(trim(regexp_replace(house_number, '[-A-Za-z]', '', 'g')) AS INTEGER) END AS number, CASE WHEN regexp_full_match(trim(regexp_replace(house_number, '-', '', 'g')), '[0-9]+') THEN try_cast(trim(regexp_replace(house_number, '-', '', 'g')) AS INTEGER) END AS number_compat,
  CASE WHEN CASE WHEN regexp_full_match(trim(regexp_replace(house_number, '[-A-Za-z]', '', 'g')), '[0-9]+') THEN try_cast(trim(regexp_replace(house_number, '[-A-Za-z]', '', 'g')) AS INTEGER) END IS NULL THEN NULL WHEN CASE WHEN regexp_full_match(trim(regexp_replace(house_number, '[-A-Za-z]', '', 'g')), '[0-9]+') THEN try_cast(trim(regexp_replace(house_number, '[-A-Za-z]', '', 'g')) AS INTEGER) END % 2 = 0 THEN 'right' ELSE 'left' END AS side,
  CAST(count(*) AS BIGINT) AS tickets
FROM parking_tickets WHERE house_number IS NOT NULL GROUP BY house_number
