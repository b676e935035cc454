WITH tok AS (
  SELECT file_name, unnest(regexp_split_to_array(value, '[\p{Zs}\t\n\x0B\f\r\x1C-\x1F\x{85}\x{2028}\x{2029}]+')) AS word FROM book_lines
)
SELECT word, CAST(count(*) AS BIGINT) AS n FROM tok WHERE word <> '' GROUP BY word
