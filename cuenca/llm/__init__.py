"""Preparing text, pages, vectors and dialogues for language-model training.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the tables of a data folder.
"""
