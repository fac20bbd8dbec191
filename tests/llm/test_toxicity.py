"""Tests for toxicity lexicon matching and training. All toxic terms and variants are synthetic."""

import numpy as np
import pytest

from coinmill.llm.folding import normalize_words
from coinmill.llm.jobs import predict_toxicity
from coinmill.llm.toxicity import Lexicon, drop_toxic, learn_lexicon, score_toxicity
from coinmill.operators.python_rows import create_small_df
from tests.llm.corpora import documents, edge_case_docs, generate_prose
from tests.support import assert_same_rows, read_input_rows, to_records, values

LEXICON = Lexicon(
    {"Toadstool": 6.0, "t0adstool": 1.0, "wet sock": 6.0}, ["toadstool soup"]
)


def make_labels_df(spark, pairs):
    rows = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in pairs]
    return create_small_df(spark, rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    "disguised",
    [
        "TOADSTOOL",
        "704d57001",
        "to@d$tool",
        "@toadstool!!",
        "_toadstool$$$",
        "\N{CYRILLIC CAPITAL LETTER TE}\N{GREEK SMALL LETTER OMICRON}adstool",
        "\N{FULLWIDTH LATIN SMALL LETTER T}oad\N{ZERO WIDTH SPACE}st\N{SOFT HYPHEN}ool",
    ],
)
def test_normalizes_obfuscated_words(disguised):
    assert normalize_words(disguised) == normalize_words("toadstool")


def test_normalization_preserves_numbers_and_accents():
    assert normalize_words("$455, in 2017: café") == ["455", "in", "2017", "café"]


def test_matches_whole_words_outside_exception_phrases(spark):
    cases = {
        "You T0ADST00L!": True,
        "a wet,\nsock": True,
        "toadstools and wet socks": False,
        "Toadstool soup": False,
        "toadstool soup, you toadstool": True,
        "toadstool " + generate_prose(0, 2000): False,
        "toadstool " * 10 + generate_prose(0, 2000): True,
    }
    scores_df = score_toxicity(documents(spark, enumerate(cases)), LEXICON)
    assert [score >= 0.5 for score in values(scores_df, "score")] == list(
        cases.values()
    )
    assert values(scores_df, "terms")[1:4] == [["wet sock"], [], []]


def test_drops_toxic_docs_and_preserves_edge_case_rows(spark):
    docs_df = documents(
        spark, [*edge_case_docs(), (None, "toadstool"), (7, "wet sock")]
    )
    assert_same_rows(drop_toxic(docs_df, LEXICON), documents(spark, edge_case_docs()))
    assert (
        score_toxicity(docs_df, LEXICON).filter("score BETWEEN 0 AND 1").count()
        == docs_df.count()
    )
    assert score_toxicity(documents(spark, []), LEXICON).isEmpty()


def test_learns_terms_and_exceptions_but_not_cooccurring_words(spark):
    def make_text(n: int) -> str:
        phrase = {0: "zork", 1: "z0rk bystander", 2: "zork soup"}.get(n % 20, "")
        return f"{generate_prose(n, 20)} {phrase} {generate_prose(-n, 20)}"

    docs_df = documents(
        spark, edge_case_docs() + [(n, make_text(n)) for n in range(20, 820)]
    )
    labels = [(n, int(n % 20 < 2)) for n in range(20, 820)] + [
        (None, 1),
        (1, None),
        (999, 1),
    ]
    lexicon = learn_lexicon(docs_df, make_labels_df(spark, labels + labels[:9]))
    assert "zork soup" in lexicon.exceptions
    eval_texts = ["ZORK", "a bystander", "zork soup", generate_prose(1000, 40)]
    scores = values(
        score_toxicity(documents(spark, enumerate(eval_texts)), lexicon), "score"
    )
    assert [score >= 0.5 for score in scores] == [True, False, False, False]


@pytest.mark.parametrize("labels", [[], [(4, 1)], [(1, 1), (2, 0)]])
def test_uninformative_labels_drop_no_docs(spark, labels):
    docs_df = documents(spark, edge_case_docs())
    assert_same_rows(
        drop_toxic(docs_df, learn_lexicon(docs_df, make_labels_df(spark, labels))),
        docs_df,
    )


def test_held_out_predictions_meet_recall_thresholds(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_input_rows(large_sample_dir, "labels")
    }
    rows = to_records(predict_toxicity(spark, large_sample_dir).filter("held_out"))
    for label, min_recall in [(0, 0.99), (1, 0.85)]:
        predicted = [
            row["predicted"] for row in rows if labels.get(row["doc_id"]) == label
        ]
        assert np.mean(np.equal(predicted, label)) > min_recall
