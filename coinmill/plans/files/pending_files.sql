SELECT
    entry_id, file_id, dest_path,
    coalesce(do_overwrite, false) AS do_overwrite, coalesce(do_unzip, false) AS do_unzip
FROM file_manifest
WHERE dest_path <> '' AND dest_path[1] <> '/' AND NOT list_contains(split(dest_path, '/'), '..')
    AND (do_overwrite OR dest_path NOT IN (SELECT file_path FROM landed_files))
