"""Preparing text for language-model training: filtering, scoring, deduplicating, packing, storing.

Each module holds one operator with its own general interface, and one thin job that applies it
to a whole table. Operators take DataFrames with a ``doc_id`` and a ``text`` column; other columns
are allowed and an output column replaces an input column of the same name.
"""
