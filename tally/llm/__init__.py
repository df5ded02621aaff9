"""Operators that prepare text for training language models.

Each module holds one operator; :mod:`tally.llm.queries` applies them to whole tables.
"""
