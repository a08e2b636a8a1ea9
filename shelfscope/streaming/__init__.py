"""Streaming jobs for the listing service.

Each job reads its table as a file stream, processes all available data, and returns the stored result.
When called again with the same ``base_dir``, it resumes from its checkpoint. The jobs do not use watermarks,
because late-arriving rows must never be dropped.
"""
