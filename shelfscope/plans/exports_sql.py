"""DuckDB reference query for the export size job."""

SIZE_BY_FILE_TYPE = """
SELECT lower(string_split(file_name, '.')[-1]) AS file_type, count(DISTINCT file_name) AS files,
    sum(strlen(coalesce(raw_line, '')) + 1)::BIGINT AS size_bytes, size_bytes / 1048576 AS size_mb
FROM export_lines GROUP BY file_type"""
