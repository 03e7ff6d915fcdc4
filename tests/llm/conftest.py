import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="llm-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    return session


#: Made-up texts for the edge cases every operator must take.
ODD_TEXTS = [None, "", " \n\t ", "one", "The cat, THE cat. " * 40, "x" * 3000, "é́ 日本 \U0001f600 �", "a\x00b  c", "same text here", "same text here"]
SCHEMA = "doc_id long, text string, lang string, source string, n_tokens long, score string, _text string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with a null id, repeated rows, null columns and columns named like the operators' own."""
    rows = [(i, t, None if i % 2 else "en", None, -1, "mine", "mine") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, (None, "same text here", None, None, None, None, None), rows[4], rows[4]], SCHEMA)
