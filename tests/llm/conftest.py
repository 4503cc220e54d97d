"""Documents for the tests of the corpus operators."""

import os
import sys

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score string, `Spans` string"


@pytest.fixture
def documents(spark: SparkSession):
    """Build documents from ``(doc_id, text)``; two more columns have names that operators use too."""

    def build(*rows):
        return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x", "y") for i, t in rows], DOCUMENT)

    return build
