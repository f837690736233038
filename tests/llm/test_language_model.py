"""Compare the language model with a dictionary-based reference implementation. All texts are synthetic."""

import math
import random
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from feedgate import ConfigurationError, DestinationExists
from feedgate.llm import language_model
from feedgate.llm.language_model import (
    LanguageModel,
    fit_language_model,
    interpolated_scores,
    score_documents,
)
from feedgate.llm.ngram_counts import RETAINED, CountedCorpus
from tests.llm.corpora import (
    build_edge_case_rows,
    load_sample_texts,
    texts,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    get_physical_plan,
    collect_sorted,
)

START, END = "start", "end"


def extract_ngrams(text, order):
    tokens = [START] * (order - 1) + (text or "").encode().lower().split() + [END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


class ReferenceModel:
    def __init__(self, train_texts, order):
        suffixes = [
            ngram[start:]
            for text in train_texts
            for ngram in extract_ngrams(text, order)
            for start in range(order)
        ]
        self.counts = Counter(suffixes)
        self.contexts = Counter(suffix[:-1] for suffix in suffixes)
        self.vocabulary = [suffix[0] for suffix in self.counts if len(suffix) == 1]

    def parts(self, ngram, weights):
        """Return each level's bucket and the probability contributions of the uniform distribution and each level."""
        buckets, contributions = [], [1 / (len(self.vocabulary) + 1)]
        for level in range(len(ngram)):
            suffix = ngram[-level - 1 :]
            context_count = self.contexts[suffix[:-1]]
            buckets.append(context_count.bit_length())
            weight = weights[level][buckets[-1]] if context_count else 0
            contributions = [prob * (1 - weight) for prob in contributions] + [
                weight * self.counts[suffix] / max(context_count, 1)
            ]
        return buckets, contributions

    def score(self, text, weights):
        return sum(
            math.log10(sum(self.parts(ngram, weights)[1]))
            for ngram in extract_ngrams(text, len(weights))
        )

    def improve(self, validation_texts, weights):
        level_mass, cumulative_mass = Counter(), Counter()
        for ngram in (
            ngram
            for text in validation_texts
            for ngram in extract_ngrams(text, len(weights))
        ):
            buckets, contributions = self.parts(ngram, weights)
            for level, bucket in enumerate(buckets):
                level_mass[level, bucket] += contributions[level + 1] / sum(
                    contributions
                )
                cumulative_mass[level, bucket] += sum(contributions[: level + 2]) / sum(
                    contributions
                )
        return {
            key: (level_mass[key] + 0.5) / (cumulative_mass[key] + 1)
            for key in cumulative_mass
            if key[1]
        }


def generate_markov_text(seed, n_words):
    """Generate text in which most words are determined by the previous two."""
    rng, words = random.Random(seed), [0, 1]
    for _ in range(n_words):
        words.append(
            (3 * words[-1] + words[-2]) % 40
            if rng.random() < 0.7
            else int(rng.paretovariate(0.5))
        )
    return " ".join(f"W{word}" for word in words[2:])


@pytest.mark.parametrize(
    ("order", "block_tokens"), [(1, 1 << 20), (3, 2500), (4, 1 << 20)]
)
def test_weights_and_scores_match_reference_model(spark, order, block_tokens):
    rows = [
        (doc_id, generate_markov_text(doc_id, doc_id % 90)) for doc_id in range(300)
    ] + build_edge_case_rows()
    documents = with_conflicting_columns(
        texts(spark, rows), "role", "row", "score", "block"
    )
    scored = score_documents(
        documents,
        F.expr("doc_id % 7 != 0"),
        order,
        F.expr("doc_id % 4 = 0"),
        block_tokens,
    )
    train_rows = [
        (doc_id, text) for doc_id, text in rows if doc_id is not None and doc_id % 7
    ]

    retained_model = ReferenceModel(
        [text for doc_id, text in train_rows if doc_id % 4], order
    )
    weights = np.full_like(scored.weights, 0.5)
    for _ in scored.progress:
        updated_weights = retained_model.improve(
            [text for doc_id, text in train_rows if doc_id % 4 == 0], weights
        )
        weights[tuple(zip(*updated_weights))] = list(updated_weights.values())
    assert {key: scored.weights[key] for key in updated_weights} == pytest.approx(
        updated_weights
    )
    assert len(scored.progress) > 2 and scored.progress[:-1] == sorted(
        scored.progress[:-1]
    )

    model = ReferenceModel([text for _, text in train_rows], order)
    expected = [
        (
            doc_id,
            len(extract_ngrams(text, order)),
            model.score(text, scored.weights.tolist()),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_sorted(scored.scores.select("doc_id", "n_tokens", "score")), expected
    )
    assert (scored.train_tokens, scored.vocabulary_size) == (
        model.contexts[()],
        len(model.vocabulary),
    )
    for context in (
        (START,) * 3,
        (START, b"w1", b"w3"),
        (b"w1", b"unknown", b"w1"),
        (b"unknown",) * 3,
    ):
        continuations = [
            (*context, token)[-order:] for token in (*model.vocabulary, b"unknown")
        ]
        assert sum(
            sum(model.parts(ngram, scored.weights)[1]) for ngram in continuations
        ) == pytest.approx(1)


def test_job_baseline_matches_sql_and_model_beats_it_on_held_out_texts(spark, tmp_path):
    rows = load_sample_texts("sf0.01") + build_edge_case_rows()
    result = interpolated_scores(spark, write_corpus(tmp_path, rows))
    split_rows = [
        (doc_id, text, doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0)
        for doc_id, text in rows
    ]
    connection = duckdb.connect()
    connection.register(
        "split_documents",
        create_arrow_table(split_rows, "doc_id bigint, text string, held_out boolean"),
    )
    expected = connection.sql(
        (
            Path(language_model.__file__).parent / "sql" / "unigram_scores.sql"
        ).read_text()
    )
    assert_same_rows(
        collect_sorted(result.select(expected.columns)), expected.fetchall()
    )
    score, base_score = (
        result.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score < score < 0


def test_word_order_affects_perplexity_and_held_out_texts_do_not_leak(spark):
    train_rows = [(doc_id, generate_markov_text(doc_id, 80)) for doc_id in range(200)]
    words = generate_markov_text(999, 300).split()
    test_rows = [
        (-1, " ".join(words)),
        (-2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    without_duplicates, with_duplicates = (
        collect_sorted(
            score_documents(texts(spark, rows), F.expr("doc_id >= 0")).scores.filter(
                "doc_id IN (-1, -2)"
            )
        )
        for rows in (
            train_rows + test_rows,
            train_rows + test_rows + [(-3, test_rows[1][1])] * 100,
        )
    )
    assert_same_rows(without_duplicates, with_duplicates)
    (*_, base_score, _, perplexity), (
        *_,
        shuffled_base_score,
        _,
        shuffled_perplexity,
    ) = without_duplicates
    assert (
        base_score == pytest.approx(shuffled_base_score)
        and 2 * perplexity < shuffled_perplexity
    )


def test_blocks_are_evenly_partitioned_with_one_shuffle_per_side(spark):
    df = spark.range(48, numPartitions=3).selectExpr(
        "id AS doc_id", "repeat('a ', 24) AS text", f"{RETAINED} role"
    )

    def get_partition_stats(block):
        return pa.table(
            {
                "task": [TaskContext.get().partitionId()],
                "n_tokens": [len(block.counts[0])],
            }
        )

    stats_df = CountedCorpus(df, order=1, block_tokens=100).map_blocks(
        get_partition_stats, "task bigint, n_tokens bigint"
    )
    assert get_physical_plan(stats_df).count("Exchange") == 2
    assert sorted(map(tuple, stats_df.collect())) == [
        (partition_id, 100) for partition_id in range(12)
    ]


def test_saved_model_matches_reference_on_smaller_and_larger_corpora(spark, tmp_path):
    train_rows = [
        (doc_id, generate_markov_text(doc_id, doc_id % 90)) for doc_id in range(300)
    ]
    path = str(tmp_path / "model [1]")
    fitted = fit_language_model(texts(spark, train_rows), path)
    model = LanguageModel.load(spark, path)
    reference = ReferenceModel([text for _, text in train_rows], 3)
    assert (model.weights == fitted.weights).all() and (
        model.weights[:, 1:] != 0.5
    ).all()
    larger_corpus = [
        (doc_id, generate_markov_text(doc_id, 100)) for doc_id in range(1000, 1400)
    ] + build_edge_case_rows()
    assert (
        sum(len(extract_ngrams(text, 3)) for _, text in larger_corpus)
        > 2 * 2500 * model.counts.n_shards
    )
    for rows in ([(1, "w1 unknown")], larger_corpus):
        scores = model.score(
            with_conflicting_columns(texts(spark, rows), "lane", "role"),
            block_tokens=2500,
        )
        expected = [
            (
                doc_id,
                len(extract_ngrams(text, 3)),
                reference.score(text, model.weights.tolist()),
            )
            for doc_id, text in rows
        ]
        assert_same_rows(
            collect_sorted(scores.select("doc_id", "n_tokens", "score")), expected
        )
    with pytest.raises(DestinationExists):
        fit_language_model(texts(spark, train_rows), path)


def test_saved_model_fitted_on_empty_corpus(spark, tmp_path):
    model = fit_language_model(texts(spark, []), str(tmp_path / "model"), order=1)
    assert collect_sorted(model.score(texts(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert model.score(texts(spark, [])).collect() == []
    with pytest.raises(ConfigurationError, match="no language model"):
        LanguageModel.load(spark, str(tmp_path))


def test_handles_empty_training_set(spark, tmp_path):
    assert interpolated_scores(spark, write_corpus(tmp_path)).collect() == []
    scored = score_documents(
        texts(spark, [(1, "a b"), (None, None)]), F.lit(False), order=2
    )
    assert collect_sorted(scored.scores) == [
        (1, False, 3, 0, 0.0, 0.0, 1.0),
        (None, False, 1, 0, 0.0, 0.0, 1.0),
    ]
    assert (scored.weights[:, 1:] == 0.5).all()
    with pytest.raises(ConfigurationError):
        score_documents(texts(spark, []), F.lit(True), order=0)
