"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text."""

import math
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from coinmill.llm.arrays import slice_text_batches
from coinmill.llm.corpus import sample_labels, select_texts, sanitized_text
from coinmill.llm.descent import minimise_with_adam, sigmoid
from coinmill.llm.folding import normalize_words
from coinmill.runtime import materialize_as_parquet

# Limit on terms plus exceptions, since the lexicon is sent to every task.
MAX_PHRASES = 1_000_000
# Significance threshold for a word's association with toxic examples (p of about 1 in 10,000).
_MIN_LOG_LIKELIHOOD_RATIO = 7.5
# Minimum number of clean examples a phrase must appear in to become an exception.
_MIN_CLEAN_EXAMPLES = 5
# L1 and L2 regularization strengths, relative to the log loss summed over all examples.
_LASSO, _RIDGE = 0.02, 0.01
_MATCH_SCHEMA = pa.schema(
    {
        "example": pa.int64(),
        "toxic": pa.bool_(),
        "value": pa.float64(),
        "term": pa.string(),
        "phrases": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class Lexicon:
    """Whole words or phrases and their ``weights``, matched after applying `normalize_words`.

    Matches inside one of the ``exceptions`` are ignored. A text's log odds are
    ``bias + total_weight / length_norm(n_words)``, where the total includes every occurrence.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = ()
    bias: float = -4.0

    def __post_init__(self) -> None:
        if len(self.weights) + len(self.exceptions) > MAX_PHRASES:
            raise ValueError(f"a lexicon holds at most {MAX_PHRASES} phrases")


def length_norm(n_words: int) -> float:
    """Return the length normalization factor for a text.

    It grows like the standard deviation of the number of chance matches, so long texts need more
    evidence without having their real matches diluted.
    """
    return math.sqrt(1 + n_words / 100)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each row's ``score`` from 0 to 1, its ``n_words``, and the normalized ``terms`` matched.

    Texts are never truncated; a null or empty text is scored on the bias alone. Every row is scored,
    including duplicates and null ids. If several terms normalize to the same form, the highest
    weight is used. Other columns are ignored; empty input returns no rows.
    """
    return docs.select(
        "doc_id", _make_scorer(lexicon)(sanitized_text()).alias("judged")
    ).select("doc_id", "judged.*")


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """Return the rows that score below ``threshold``, keeping all columns. Does not shuffle."""
    return docs.where(_make_scorer(lexicon)(sanitized_text())["score"] < threshold)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_terms: int = 5000,
) -> Lexicon:
    """Fit a lexicon on a deterministic sample of up to ``max_examples`` ``(doc_id, toxic)`` labels.

    The candidates are the ``max_terms`` words most strongly associated with toxic examples. A bigram
    containing a candidate becomes an exception if it appears only in clean examples. Weights come
    from a sparse logistic regression, which drops words that merely co-occur with toxic terms. The
    driver collects one count per matched (example, candidate) pair, and no document text.

    Null labels and labels without a document are ignored; an id with conflicting labels is toxic.
    Unless both classes are present, the lexicon is empty and rejects nothing.
    """
    sampled = sample_labels(labels.select("doc_id", "toxic").dropna(), max_examples)
    doc_labels = sampled.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    examples = select_texts(docs).join(
        F.broadcast(materialize_as_parquet(doc_labels)), "doc_id"
    )
    n_toxic, n_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    if not (n_toxic and n_clean):
        return Lexicon({})
    terms = _select_candidate_terms(examples, n_toxic / (n_toxic + n_clean), max_terms)
    matches = materialize_as_parquet(_find_term_matches(examples, terms))
    exceptions = _learn_exceptions(matches, max_terms)
    valid_matches = matches.where(
        ~F.exists("phrases", lambda phrase: phrase.isin(exceptions))
    )
    features = valid_matches.groupBy("example", "toxic", "term").agg(
        F.sum("value").alias("value")
    )
    weights, bias = _fit_term_weights(features.toArrow(), terms, n_toxic, n_clean)
    return Lexicon(weights, exceptions, bias)


class LexiconMatcher:
    """Finds all lexicon terms in a single pass over a text, regardless of lexicon size."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        terms_by_weight = sorted(lexicon.weights.items(), key=lambda item: item[1])
        for phrase, weight in [
            *terms_by_weight,
            *((p, None) for p in lexicon.exceptions),
        ]:
            if normalized := " ".join(normalize_words(phrase)):
                self._automaton.add_word(f" {normalized} ", (normalized, weight))
        self._automaton.make_automaton()

    def find(self, padded_text: str) -> list[tuple[int, str, float]]:
        """Return ``(start, term, weight)`` for each match that is not inside an exception.

        Every word in ``padded_text`` must have a space on both sides.
        """
        raw_matches = self._automaton.iter(padded_text) if len(self._automaton) else ()
        candidates = [
            (end - len(phrase), phrase, weight) for end, (phrase, weight) in raw_matches
        ]
        matches, exception_end = [], 0
        for start, phrase, weight in sorted(
            candidates, key=lambda match: (match[0], match[2] is not None)
        ):
            if weight is None:
                exception_end = max(exception_end, start + len(phrase))
            elif start + len(phrase) > exception_end:
                matches.append((start, phrase, weight))
        return matches


def _join_and_pad(words: list[str]) -> str:
    return f" {' '.join(words)} "


def _make_scorer(lexicon: Lexicon) -> Callable[[Column], Column]:
    result_type = pa.struct(
        {"score": pa.float64(), "n_words": pa.int64(), "terms": pa.list_(pa.string())}
    )

    @F.arrow_udf("score double, n_words long, terms array<string>")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for texts in batches:
            rows = []
            for words in (normalize_words(text.as_py()) for text in texts):
                matches = matcher.find(_join_and_pad(words))
                normalized_weight = sum(weight for *_, weight in matches) / length_norm(
                    len(words)
                )
                terms = sorted({term for _, term, _ in matches})
                rows.append(
                    (sigmoid(lexicon.bias + normalized_weight), len(words), terms)
                )
            yield pa.array(rows, result_type)

    return score_texts


def _select_candidate_terms(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> list[str]:
    """Return words at least three times as likely in toxic examples, ranked by log-likelihood ratio."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in slice_text_batches(batches, 16 << 20):
            counts_by_label = {True: Counter(), False: Counter()}
            for text, is_toxic in zip(chunk["text"], chunk["toxic"].to_pylist()):
                counts_by_label[is_toxic].update(set(normalize_words(text.as_py())))
            for is_toxic, counts in counts_by_label.items():
                if counts:
                    columns = [
                        list(counts),
                        [is_toxic] * len(counts),
                        list(counts.values()),
                    ]
                    yield pa.record_batch(columns, ["term", "toxic", "n"])

    by_term = examples.mapInArrow(
        count_doc_frequencies, "term string, toxic boolean, n long"
    ).groupBy("term")
    term_counts = by_term.agg(
        F.sum(F.when(F.col("toxic"), F.col("n"))).alias("t"), F.sum("n").alias("n")
    )
    n_total = F.col("n")
    n_toxic = F.col("t")
    n_clean = F.col("n") - F.col("t")
    is_overrepresented = n_toxic / toxic_rate >= 3 * n_clean / (1 - toxic_rate)
    llr = n_toxic * F.log(n_toxic / n_total / toxic_rate)
    llr += n_clean * F.log(F.greatest(n_clean, F.lit(1)) / n_total / (1 - toxic_rate))
    ranked = term_counts.where(
        is_overrepresented & (llr >= _MIN_LOG_LIKELIHOOD_RATIO)
    ).orderBy(llr.desc(), "term")
    return [row.term for row in ranked.take(max_terms)]


def _find_term_matches(examples: DataFrame, terms: list[str]) -> DataFrame:
    """Return one row per match with its length-normalized ``value`` and left and right bigrams (``phrases``)."""

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(Lexicon(dict.fromkeys(terms, 1.0)))
        for chunk in slice_text_batches(batches):
            matches = []
            for row in chunk.to_pylist():
                words = normalize_words(row.pop("text"))
                padded_text, row["value"] = _join_and_pad(words), 1 / length_norm(
                    len(words)
                )
                for start, term, _ in matcher.find(padded_text):
                    end = start + len(term)
                    left_bigram = padded_text[
                        padded_text.rfind(" ", 0, start - 1) + 1 : end
                    ].strip()
                    right_bigram = padded_text[start : padded_text.find(" ", end + 1)]
                    matches.append(
                        row
                        | {
                            "term": term,
                            "phrases": sorted({left_bigram, right_bigram} - {term}),
                        }
                    )
            yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)

    examples_with_ids = examples.select(
        F.monotonically_increasing_id().alias("example"), "toxic", "text"
    )
    return examples_with_ids.mapInArrow(find_matches, from_arrow_schema(_MATCH_SCHEMA))


def _learn_exceptions(matches: DataFrame, max_phrases: int) -> list[str]:
    example_phrases = matches.select(
        "example", "toxic", F.explode("phrases").alias("phrase")
    ).distinct()
    phrase_stats = example_phrases.groupBy("phrase").agg(
        F.bool_or("toxic").alias("toxic"), F.count("*").alias("n")
    )
    clean_phrases = phrase_stats.where(
        ~F.col("toxic") & (F.col("n") >= _MIN_CLEAN_EXAMPLES)
    )
    return [
        row.phrase
        for row in clean_phrases.orderBy(F.desc("n"), "phrase").take(max_phrases)
    ]


def _fit_term_weights(
    features: pa.Table, terms: list[str], n_toxic: int, n_clean: int
) -> tuple[dict[str, float], float]:
    """Fit non-negative term weights and the bias. Examples with no match contribute only their count."""
    term_indices = pc.index_in(
        features["term"], pa.array(terms, pa.string())
    ).to_numpy()
    _, first_indices, example_indices = np.unique(
        features["example"].to_numpy(), True, True
    )
    values = features["value"].to_numpy()
    labels = features["toxic"].to_numpy()[first_indices]
    n_unmatched = n_toxic + n_clean - len(labels)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights, bias = params[:-1], params[-1]
        scores = sigmoid(
            bias + np.bincount(example_indices, values * weights[term_indices])
        )
        weight_grads = np.bincount(
            term_indices, values * (scores - labels)[example_indices], len(terms)
        )
        bias_grad = scores.sum() + n_unmatched * sigmoid(bias) - n_toxic
        return np.append(weight_grads + _LASSO + _RIDGE * weights, bias_grad)

    zero_weights = np.zeros(len(terms))
    initial = np.append(zero_weights, math.log(n_toxic / n_clean))
    *weights, bias = minimise_with_adam(
        compute_gradient, initial, np.append(zero_weights, -np.inf), rate=0.3
    ).tolist()
    # Cap the bias so a text with no matches is never rejected, even if most examples were toxic.
    return {term: weight for term, weight in zip(terms, weights) if weight > 0}, min(
        bias, -1.0
    )
