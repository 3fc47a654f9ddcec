-- Files, small files, bytes and blocks per directory.
WITH f AS (SELECT DISTINCT entry_id, path, length, block_size FROM fs_listing WHERE NOT is_dir)
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir, count(*)::BIGINT AS n_files,
       count(*) FILTER (WHERE length < block_size)::BIGINT AS n_small, sum(length)::BIGINT AS total_bytes,
       sum(CASE WHEN length > 0 THEN (length + block_size - 1) // block_size ELSE 0 END)::BIGINT AS n_blocks
FROM f GROUP BY 1
