"""tidemark: a Spark-native medallion engine for monthly per-seller sales files.

Landing files are validated and loaded once into a raw bronze table with file
lineage; silver types, validates, deduplicates and flags the lines; gold builds
a star schema and business reports; a quality monitor gates publication.

Every operator is a function from DataFrames to a DataFrame, so Catalyst sees
one declarative plan per job and chooses joins, pushes filters and prunes
columns by itself.
"""

__version__ = "0.1.0"
