-- Every storage block of every listed file.
WITH f AS (SELECT DISTINCT entry_id, path, length, block_size FROM fs_listing WHERE NOT is_dir)
SELECT path, ((length + block_size - 1) // block_size)::BIGINT AS n_blocks, i::BIGINT AS block_index,
       least(block_size, length - i * block_size)::BIGINT AS block_length
FROM (SELECT *, unnest(range((length + block_size - 1) // block_size)) AS i FROM f WHERE length > 0)
