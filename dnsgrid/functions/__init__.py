"""Column expressions: address arithmetic and record-field derivations.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none calls back into Python.
"""
