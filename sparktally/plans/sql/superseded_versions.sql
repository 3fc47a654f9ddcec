WITH files AS (SELECT DISTINCT * FROM archive_files),
versions AS (
    SELECT archive_path, version, bool_or(file_name = '_SUCCESS') AS complete, count(*) AS n_files, sum(length)::BIGINT AS total_bytes
    FROM files GROUP BY ALL
)
SELECT archive_path, version, complete, newest AS superseded_by, n_files, total_bytes
FROM versions JOIN (SELECT archive_path, max(version) AS newest FROM versions WHERE complete GROUP BY ALL) USING (archive_path)
WHERE version < newest
