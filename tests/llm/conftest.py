import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

import rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with an extra column named like the operators' working columns."""
    from pyspark.sql import functions as F
    return spark.createDataFrame(rows.odd_documents(), rows.SCHEMA).withColumn("doc", F.lit("extra")) \
        .withColumn("row", F.lit(1)).withColumn("copy", F.lit(2)).withColumn("place", F.lit(3)).repartition(4)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
