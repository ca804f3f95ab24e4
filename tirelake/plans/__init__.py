"""Jobs: each reads a data folder's tables, runs operators and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus optional parameters with the
shop's defaults, and is lazy: nothing runs until the caller acts.
"""
