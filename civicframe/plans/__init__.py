"""Election jobs composed from the generic operators.

Every public job takes ``(spark, folder)`` where ``folder`` holds the raw
exports as Parquet tables, and returns a lazy DataFrame. Job-level building
blocks take DataFrames so they can be reused on other inputs.
"""
