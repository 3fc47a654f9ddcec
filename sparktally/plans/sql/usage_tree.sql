-- Files and bytes below every directory that a file's path names, and below the root.
WITH files AS (SELECT DISTINCT entry_id, length, replication, string_split(path, '/') AS p FROM fs_listing WHERE NOT is_dir),
below AS (SELECT length, replication, unnest(list_distinct(list_concat(['/'],
  list_transform(range(2, len(p)), lambda i: array_to_string(p[1:i], '/'))))) AS dir FROM files)
SELECT dir, count(*)::BIGINT AS n_files, sum(length)::BIGINT AS total_bytes, sum(length * replication)::BIGINT AS stored_bytes
FROM below GROUP BY dir
