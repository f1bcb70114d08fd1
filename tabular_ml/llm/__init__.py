"""Operators for preparing language-model training text: filters, duplicates, packing, archives.

Each module holds one operator with its own general interface.  ``queries`` applies them to the
``documents`` and ``pages`` tables of a data folder.
"""
