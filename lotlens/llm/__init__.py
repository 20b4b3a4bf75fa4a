"""Text preprocessing for language models: filtering, deduplication, search, tokenization, packing and web archives.

Operators select their input columns by name first (`doc_id` and `text` for documents), so extra columns cannot
cause name collisions. Null text is treated as an empty string, text is never truncated, and empty input yields
an empty result. Each operator documents any additional rules.
"""
