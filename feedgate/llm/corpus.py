"""Input tables and vocabulary files for the built-in corpus jobs."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.errors import ConfigurationError
from feedgate.storage import join_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Binary (0 or 1) annotator labels for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
    # Test items that must not appear in training data.
    "benchmark": "item_id bigint, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        join_path(data_dir, f"{name}.parquet")
    )


def get_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of vocabulary file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(folder, name)


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% holdout set, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and, if ``n_chars`` exists, recompute it for rows whose text changed."""
    updates = {"text": text}
    if "n_chars" in documents.columns:
        length = F.length(text).cast(documents.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(
            text.eqNullSafe(F.col("text")), F.col("n_chars")
        ).otherwise(length)
    return documents.withColumns(updates)
