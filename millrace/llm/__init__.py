"""Text corpus preparation for language-model training, from web archives to packed sequences.

Nothing else in the library depends on this package. Its operators read only the specified columns,
so other input columns may have any name.
"""
