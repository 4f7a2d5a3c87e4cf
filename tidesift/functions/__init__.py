"""Column expressions for parsing, cleaning and validating individual values.

Functions that depend on a column's type take its ``StructField``. Those applied to dozens of columns at once are also
available as SQL strings (``*_sql``), which need one call to Spark instead of one per operator.
"""
