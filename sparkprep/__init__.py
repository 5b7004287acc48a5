"""sparkprep: data preparation for messy uploaded tables, as Spark DataFrame jobs.

Every operator is a function from DataFrame to DataFrame (or to a small
report DataFrame).  Steps that depend on the data first run one aggregate
over all eligible columns, bring back a handful of statistics per column,
and then apply a single lazy projection, so data rows never pass through the
driver and the number of Spark jobs does not grow with the row count.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
