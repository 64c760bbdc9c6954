"""Text corpus preprocessing for language model training.

The operators take DataFrames and read only their documented columns, mostly ``doc_id`` and
``text``, so other columns may have any name. ``queries`` applies them to a directory of tables.
"""
