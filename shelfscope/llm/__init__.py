"""Text corpus preprocessing for LLM training: extraction, filtering, deduplication, mixing and packing.

Nothing else in the package depends on this subpackage. :mod:`shelfscope.llm.jobs` applies each operator to the
corpus tables with its production settings.
"""
