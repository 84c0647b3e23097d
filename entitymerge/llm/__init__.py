"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this subpackage.  ``queries`` holds one
function per job over a data folder; each operator has a module of its own.
"""
