"""Spark data pipelines for a tabular decision model.

``functions`` builds column expressions and ``operators`` transforms DataFrames; both are
table-agnostic. ``sources``, ``features`` and ``models`` handle storage. ``jobs`` and
``streaming`` run the model lifecycle stages on the loan data defined in ``loans``, and ``plans``
provides predefined queries over a directory of tables.
"""

__version__ = "0.1.0"
