"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame and the name of its text column. It either adds columns to the input rows,
overwriting any with the same names, or returns results keyed by document id. Other input columns are never read,
so their names cannot collide. The rest of the library does not depend on this subpackage.
"""
