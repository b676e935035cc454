SELECT DISTINCT physicalid, borocode, street FROM (
  SELECT physicalid, borocode, lower(st_label) AS street FROM street_segments
  UNION ALL SELECT physicalid, borocode, lower(full_stree) FROM street_segments
) WHERE street IS NOT NULL
