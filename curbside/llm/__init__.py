"""Operators for preparing language-model training text on Spark.

Each module holds one operator over a table of documents (or pages, or
vectors).  They read only the key and content columns they name, so other
columns may have any name or type.  ``curbside.llm.queries`` applies them to
whole tables.
"""
