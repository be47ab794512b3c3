"""lethe: storage retention planning and cleanup on Apache Spark.

The library reads a file system namespace inventory and a copy of a table
catalog as DataFrames, works out which files, directories, tables and
partitions nobody has read for longer than a policy allows, and turns that
into reviewable plans. Separate jobs apply a plan by moving data to a
recoverable trash, dropping catalog entries and recording every outcome.
"""

__version__ = "0.1.0"
