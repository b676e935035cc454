WITH tok AS (
  SELECT file_name, unnest(regexp_split_to_array(value, '[\p{Zs}\t\n\x0B\f\r\x1C-\x1F\x{85}\x{2028}\x{2029}]+')) AS word FROM book_lines
)
, c AS (SELECT word, count(*) AS n FROM tok WHERE word <> '' GROUP BY word),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, word ASC) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS n FROM r WHERE rank <= 100
