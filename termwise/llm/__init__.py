"""Prepare a text corpus for training language models: archive, filter, deduplicate, redact and mix it.

Nothing else in the library imports this subpackage. ``termwise.llm.queries`` applies the operators to a data folder.
"""
