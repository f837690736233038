"""Corpus preprocessing: toxicity filtering, line and near-duplicate removal, decontamination and tokenization.

Each stage consumes the previous stage's output. All but the last return the ``documents`` columns and pass any
extra columns through. Every stage processes texts of any length in full and returns no rows for an empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm import byte_bpe, decontamination, jaccard_join, line_dedup, toxicity
from feedgate.llm.corpus import read_corpus_table, get_vocabulary_path
from feedgate.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels for ``docs`` and drop the documents it flags.

    Rows are classified independently, using only their text. Null and empty texts are kept, and nothing is
    dropped if there are no toxic labels.
    """
    return toxicity.fit_on_training_labels(spark, docs, sf_dir).drop_toxic(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in its first document, and drop documents left empty.

    Texts that were already null or blank are kept. Rows with the same id are treated as one document, and rows
    with a null id are left unchanged.
    """
    return line_dedup.drop_shared_lines(docs, drop_emptied=True)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (Jaccard threshold of 0.8 on five-word shingles).

    Texts with no words and rows with a null id are always kept. For duplicate ids, the longest text is kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark.

    Rows are evaluated independently. Null and empty texts are kept, and nothing is dropped if the benchmark is empty.
    """
    return decontamination.decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into little-endian 32-bit token ids, with SHA-256 digests of the ids and decoded text.

    Returns one row per input row regardless of its id, and drops all other columns. A null text has no tokens.
    """
    return byte_bpe.round_trip(docs, get_vocabulary_path(byte_bpe.RANK_FILE)).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
