"""Operators for preparing language-model training text at scale.

Each module holds one operator over DataFrames; :mod:`restock.llm.jobs` applies
them to a folder of tables. Nothing outside this subpackage depends on it.
"""
