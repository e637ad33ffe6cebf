"""DuckDB reference SQL for the loading queries that do not need to open an archive."""

DISCOVER_ARCHIVES = """
SELECT file_path, octet_length(content) AS size FROM snapshot_files
WHERE file_path ILIKE '2026-02/%EMPRE%.zip' AND file_path NOT LIKE '%/%/%'
"""
