-- Directories with at least two small non-empty files and the blocks packing saves.
WITH f AS (SELECT DISTINCT entry_id, path, length, block_size FROM fs_listing WHERE NOT is_dir)
SELECT dir, n_small, small_bytes, n_small AS blocks_now,
       ((small_bytes + b - 1) // b)::BIGINT AS blocks_packed, (n_small - (small_bytes + b - 1) // b)::BIGINT AS saved
FROM (SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir, count(*)::BIGINT AS n_small,
             sum(length)::BIGINT AS small_bytes, max(block_size) AS b
      FROM f WHERE length > 0 AND length < block_size GROUP BY 1)
WHERE n_small >= 2
