"""Operators that turn a crawled text corpus into language-model training data.

Each module holds one operator over DataFrames; ``jobs`` applies them to whole
tables with production settings.
"""
