-- Keyed lines whose hour had closed, by a watermark of one hour, when they arrived.
WITH seen AS (SELECT read_at, max(written_at) AS latest FROM corpus_lines GROUP BY read_at),
marks AS (SELECT read_at, max(latest) OVER (ORDER BY read_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 HOUR AS mark FROM seen),
lines AS (SELECT *, date_trunc('hour', written_at) + INTERVAL 1 HOUR AS window_end FROM corpus_lines JOIN marks USING (read_at)
  WHERE line IS NOT NULL AND (line = '' OR rtrim(line, ' ') <> ''))
SELECT line_id, split_part(line, ' ', 1) AS key, written_at, read_at, window_end,
  ((epoch_us(mark) - epoch_us(window_end)) // 1000000)::BIGINT AS late_seconds
FROM lines WHERE window_end <= mark
