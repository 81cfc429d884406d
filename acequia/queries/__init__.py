"""All jobs and reports, exposed as functions with the signature `(spark, data_dir) -> DataFrame`.

`data_dir` contains the standard tables defined in `acequia.sources.schemas`. Queries that write
output use a new directory under `spark.checkpoint.dir` and return the table read back from it.
Queries expressible in plain SQL have an equivalent in `sql/<query>.sql`, and the tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from acequia.queries import datasets, devices, landing, scoring, sources, streams
