"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames and column names; ``queries`` applies them to a folder of tables. Where an
operator adds columns, an input column of the same name is replaced and all others pass through unchanged.
Nothing else in the library depends on this package.
"""

from scoreloom.session import register_pickle_by_value

register_pickle_by_value(__name__)
