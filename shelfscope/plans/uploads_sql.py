"""DuckDB reference query for the staging job."""

STAGED_UPLOADS = """
SELECT string_split(file_path, '/')[-1] AS staged_name, upload_id, uploaded_at, strlen(file_text) AS size_bytes,
    sha256(file_text) AS content_sha256
FROM uploads WHERE file_text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY staged_name ORDER BY uploaded_at DESC, upload_id DESC) = 1"""
