WITH tok AS (
  SELECT unnest(regexp_split_to_array(narrative, '[\p{Zs}\t\n\x0B\f\r\x1C-\x1F\x{85}\x{2028}\x{2029}]+')) AS w FROM complaints WHERE narrative IS NOT NULL
), f AS (SELECT regexp_replace(lower(w), '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g') AS word FROM tok WHERE w <> '')
SELECT word, CAST(count(*) AS BIGINT) AS n FROM f WHERE word <> '' AND NOT regexp_full_match(word, '[xX]+') GROUP BY word
