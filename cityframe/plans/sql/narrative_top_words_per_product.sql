WITH tok AS (
  SELECT lower(product) AS product, unnest(regexp_split_to_array(narrative, '[\p{Zs}\t\n\x0B\f\r\x1C-\x1F\x{85}\x{2028}\x{2029}]+')) AS w
  FROM complaints WHERE narrative IS NOT NULL AND product IS NOT NULL
), f AS (SELECT product, regexp_replace(lower(w), '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g') AS word FROM tok WHERE w <> ''),
c AS (SELECT product, word, count(*) AS n FROM f WHERE word <> '' AND NOT regexp_full_match(word, '[xX]+') GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product ORDER BY n DESC, word ASC) AS rank FROM c)
SELECT product, CAST(rank AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS n FROM r WHERE rank <= 10
