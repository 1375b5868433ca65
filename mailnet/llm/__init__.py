"""Operators that clean, deduplicate, score and tokenise training text.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of one folder.
"""
