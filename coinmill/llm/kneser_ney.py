"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), without pruning.

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each text.
A model is stored as `HashArrays` tables in a shared folder:

- ``words``: the count and id of each token. Frequent tokens get small ids, which compress well.
- ``order-N`` (the highest order): the count of each n-gram.
- Lower orders: each n-gram's continuation count (distinct preceding tokens), then the context
  statistics for the next order: the total count of the n-grams that extend it, and how many of
  those have a count of 1, 2 and 3+.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.llm.arrays import narrowed, concat_ranges, row_sums, slice_text_batches
from coinmill.llm.corpus import select_texts
from coinmill.llm.count_exchange import CountExchange, Counts, hash_keys
from coinmill.llm.hash_arrays import HashArrays, write_shard
from coinmill.llm.words import Words
from coinmill.sources.storage import Storage

_END_HASH = 1
# Id 0 is reserved: it is the lookup result for out-of-vocabulary words.
_START_ID, _FIRST_WORD_ID = 1, 2
# Discounts for counts of 1, 2 and 3+, used when a corpus is too small or regular to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class KneserNeyModel:
    """Metadata and scoring for the model stored in ``folder``."""

    folder: str
    n_shards: int
    n_tokens: int
    n_words: int
    discounts: Sequence[Sequence[float]]
    empty_context: Sequence[int]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KneserNeyModel":
        """Load the model written to ``folder`` by a completed `train_kneser_ney` run."""
        metadata = json.loads(Storage(spark, folder).read_text(f"{folder}/model.json"))
        return cls(**metadata | {"folder": folder})

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute the log10 probability of each row's full text as ``score``, without a shuffle.

        Also returns ``n_tokens``, ``n_known`` (tokens seen in training), ``perplexity`` and
        ``base_score`` (from a unigram model with add-0.5 smoothing). Out-of-vocabulary words are
        treated as a single unknown token. Null or blank text is scored as just the end token.
        Duplicate rows and rows with a null id are scored too. Other columns are ignored, and empty
        input returns no rows.
        """
        scores = select_texts(docs).mapInArrow(self._score_partition, _SCORE_SCHEMA)
        return scores.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )

    def _score_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        names = _table_names(order=len(self.discounts))
        vocab, *ngram_tables = (
            HashArrays(f"{self.folder}/{name}", self.n_shards) for name in names
        )
        for batch in slice_text_batches(batches, 4 << 20):
            tokens, offsets = _tokenize(batch["text"])
            counts, ids = vocab.lookup(hash_keys([tokens]))
            unigram_probs = (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "n_known": row_sums(counts > 0, offsets),
                    "base_score": row_sums(np.log10(unigram_probs), offsets),
                    "score": row_sums(
                        np.log10(self._predict(ids, offsets, ngram_tables)), offsets
                    ),
                }
            )

    def _predict(
        self, ids: np.ndarray, offsets: np.ndarray, ngram_tables: Sequence[HashArrays]
    ) -> np.ndarray:
        """Compute each token's probability, interpolating from uniform up to the highest order."""
        padded, positions = _pad_with_start_tokens(ids, offsets, len(ngram_tables))
        probs = np.full(len(ids), 1 / (self.n_words + 1))
        context_stats = np.array(self.empty_context)[:, None]
        for width, (table, discounts) in enumerate(
            zip(ngram_tables, self.discounts), 1
        ):
            ngram_stats = table.lookup(hash_keys(_ngram_columns(padded, width)))
            counts = ngram_stats[0, positions]
            total = context_stats[0]
            discounted = counts - np.array([0, *discounts])[np.minimum(counts, 3)]
            backoff_mass = sum(
                discount * n for discount, n in zip(discounts, context_stats[1:])
            )
            np.divide(
                discounted + backoff_mass * probs, total, out=probs, where=total > 0
            )
            context_stats = ngram_stats[1:, positions - 1]
        return probs


def train_kneser_ney(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    shard_bytes: int = 8 << 20,
    max_fan_out: int = 256,
) -> KneserNeyModel:
    """Train a model on all n-grams up to ``order`` and write it to a new shared ``folder``.

    One shard is created per ``shard_bytes`` of text, which bounds task memory; neither this nor
    ``max_fan_out`` affects scores. Rows are not deduplicated, and document ids are ignored. Empty
    input produces a model with an empty vocabulary that scores every text 0.
    """
    spark = docs.sparkSession
    texts = select_texts(docs).select("text")
    if order < 1:
        raise ValueError("order must be positive")
    if Storage(spark, folder).names(folder):
        raise FileExistsError(f"{folder} is not empty")
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    exchange = CountExchange(math.ceil(n_bytes / shard_bytes), max_fan_out)
    n_shards = exchange.n_shards

    word_counts = exchange.send(texts, _count_words)
    _run_with_shuffle_cleanup(
        exchange.receive(
            word_counts, (1, 1), partial(_write_word_shard, folder, n_shards)
        )
    )
    ngram_counts = exchange.send(texts, partial(_count_ngrams, folder, n_shards, order))
    for width in range(order, 0, -1):
        shape = width, 1 if width == order else 5
        ngram_counts = exchange.receive(
            ngram_counts, shape, partial(_write_ngram_shard, folder)
        )
    _run_with_shuffle_cleanup(ngram_counts)

    word_stats, *order_stats = _compute_counts_of_counts(spark, folder, n_shards, order)
    total, n_seen, n_once, n_twice = order_stats[0][:4]
    model = KneserNeyModel(
        folder,
        n_shards,
        n_tokens=word_stats[0],
        n_words=word_stats[1],
        discounts=[compute_modified_discounts(*stats[2:]) for stats in order_stats],
        empty_context=[total, n_once, n_twice, n_seen - n_once - n_twice],
    )
    Storage(spark, folder).write_text(f"{folder}/model.json", json.dumps(asdict(model)))
    return model


def compute_modified_discounts(*counts_of_counts: int) -> list[float]:
    """Estimate an order's three discounts from the number of n-grams with count 1, 2, 3 and 4."""
    n = dict(enumerate(counts_of_counts, 1))
    if all(counts_of_counts):
        ratio = n[1] / (n[1] + 2 * n[2])
        discounts = [
            count - (count + 1) * ratio * n[count + 1] / n[count] for count in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return list(_FALLBACK_DISCOUNTS)


def _table_names(order: int) -> list[str]:
    return ["words", *(f"order-{width}" for width in range(1, order + 1))]


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts)
    tokens = np.insert(words.hashes, words.offsets[1:], _END_HASH)
    return tokens, words.offsets + np.arange(len(words.offsets))


def _pad_with_start_tokens(
    ids: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` start tokens per text; return padded ids and new token positions."""
    padded = np.insert(ids, np.repeat(offsets[:-1], order - 1), _START_ID)
    starts = offsets[:-1] + (order - 1) * np.arange(1, len(offsets))
    return padded, concat_ranges(starts, np.diff(offsets))


def _ngram_columns(ids: np.ndarray, width: int) -> list[np.ndarray]:
    """Return the n-gram ending at each position, as ``width`` columns of token ids."""
    return [np.roll(ids, lag) for lag in reversed(range(width))]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Counts]:
    for batch in slice_text_batches(batches, 8 << 20):
        tokens, counts = np.unique(_tokenize(batch["text"])[0], return_counts=True)
        yield Counts([tokens], [counts])


def _count_ngrams(
    folder: str, n_shards: int, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Counts]:
    vocab = HashArrays(f"{folder}/words", n_shards)
    for batch in slice_text_batches(batches, 8 << 20):
        tokens, offsets = _tokenize(batch["text"])
        padded, positions = _pad_with_start_tokens(
            narrowed(vocab.lookup(hash_keys([tokens]))[1]), offsets, order
        )
        ngrams = [column[positions] for column in _ngram_columns(padded, order)]
        yield Counts(ngrams, [np.ones(len(positions), np.uint8)])


def _write_word_shard(
    folder: str, n_shards: int, shard: int, words: Counts
) -> list[Counts]:
    counts = words.values[0].astype(np.int64)
    ranks = np.argsort(np.lexsort((words.keys[0], -counts)))
    ids = _FIRST_WORD_ID + ranks * n_shards + shard
    write_shard(f"{folder}/words", shard, words.hashes(), [counts, ids])
    return []


def _write_ngram_shard(folder: str, shard: int, ngrams: Counts) -> list[Counts]:
    """Write one shard of an n-gram table and return its partial counts for the next lower order."""
    width = len(ngrams.keys)
    write_shard(f"{folder}/order-{width}", shard, ngrams.hashes(), ngrams.values)
    if width == 1:
        return []
    is_observed = ngrams.values[0] > 0
    keys = [column[is_observed] for column in ngrams.keys]
    counts = ngrams.values[0][is_observed]
    zeros = np.zeros(len(counts), np.uint8)
    continuation_counts = Counts(keys[1:], [zeros + 1, zeros, zeros, zeros, zeros])
    context_counts = Counts(
        keys[:-1], [zeros, counts, counts == 1, counts == 2, counts > 2]
    )
    return [continuation_counts, context_counts]


def _compute_counts_of_counts(
    spark: SparkSession, folder: str, n_shards: int, order: int
) -> list[list[int]]:
    """Return each table's total count and its number of entries with count > 0, 1, 2, 3 and 4."""
    stat_names = ["total", "n_seen", "n_1", "n_2", "n_3", "n_4"]

    def summarise_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for table_index, name in enumerate(_table_names(order)):
                counts = HashArrays(f"{folder}/{name}", n_shards).columns(shard)[0]
                stat_arrays = [
                    counts,
                    counts > 0,
                    *(counts == count for count in (1, 2, 3, 4)),
                ]
                row = {
                    name: int(values.sum())
                    for name, values in zip(stat_names, stat_arrays)
                }
                yield pa.RecordBatch.from_pylist([{"table": table_index, **row}])

    schema = ", ".join(f"`{name}` long" for name in ["table", *stat_names])
    totals = (
        spark.range(n_shards)
        .mapInArrow(summarise_shards, schema)
        .groupBy("table")
        .sum(*stat_names)
    )
    return [list(row[1:]) for row in totals.orderBy("table").take(order + 1)]


def _run_with_shuffle_cleanup(df: DataFrame) -> None:
    """Evaluate ``df`` for the files it writes, and have Spark delete its shuffle files promptly."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        df.count()
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
