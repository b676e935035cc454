WITH seg AS (
  SELECT physicalid, borocode, lower(st_label) AS st_label, lower(full_stree) AS full_stree,
         CASE WHEN regexp_full_match(trim(replace(l_low_hn, '-', '')), '[0-9]+') THEN try_cast(trim(replace(l_low_hn, '-', '')) AS INTEGER) END AS l_low, CASE WHEN regexp_full_match(trim(replace(l_high_hn, '-', '')), '[0-9]+') THEN try_cast(trim(replace(l_high_hn, '-', '')) AS INTEGER) END AS l_high,
         CASE WHEN regexp_full_match(trim(replace(r_low_hn, '-', '')), '[0-9]+') THEN try_cast(trim(replace(r_low_hn, '-', '')) AS INTEGER) END AS r_low, CASE WHEN regexp_full_match(trim(replace(r_high_hn, '-', '')), '[0-9]+') THEN try_cast(trim(replace(r_high_hn, '-', '')) AS INTEGER) END AS r_high
  FROM (SELECT DISTINCT * FROM street_segments)
)
SELECT * FROM seg
