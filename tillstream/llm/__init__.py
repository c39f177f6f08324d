"""Operators that turn a raw text corpus into training data for language models.

Each module holds one operator with a general DataFrame interface; ``queries``
applies them to the stored tables of a data folder.
"""
