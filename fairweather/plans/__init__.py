"""The library's computations, expressed as DataFrame plans that do not publish any output.

Each module defines DataFrame transformations, followed by entry points that take ``(spark, data_dir)`` and apply
them to the source tables.
"""
