"""Operators that prepare text for training language models.

Each module holds one operator over plain DataFrames and a thin job that
applies it to a folder of Parquet tables. Nothing else in the library
depends on this subpackage.
"""
