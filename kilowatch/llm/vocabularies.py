"""Loading of published tokenizer vocabularies, which are small enough to broadcast."""

import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

MAX_VOCABULARY_BYTES = 64 * 2**20


def read_vocabulary(spark: SparkSession, path: str | None, default_name: str) -> bytes:
    """Read a vocabulary from a local or Spark-readable path, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    if os.path.isfile(path):
        with open(path, "rb") as file:
            content = file.read(MAX_VOCABULARY_BYTES + 1)
    else:
        content = (
            spark.read.format("binaryFile")
            .load(path)
            .select(F.substring("content", 1, MAX_VOCABULARY_BYTES + 1))
            .first()[0]
        )
    if len(content) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return bytes(content)
