"""Preparation of training text at corpus scale: cleaning, deduplication, mixing and packing.

Every module works on plain DataFrames with a document id and a text column, names its columns as
parameters, and treats a null text as empty. Intermediate tables go below the folder named by
`spark.checkpoint.dir`.
"""
