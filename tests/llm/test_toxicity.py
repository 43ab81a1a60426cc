"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import random
from itertools import product

import pyarrow as pa
import pytest

from lanewise.llm import deobfuscation, queries
from lanewise.llm.deobfuscation import (
    build_lattice,
    deobfuscate_texts,
    make_deobfuscator,
    viterbi,
)
from lanewise.llm.tables import read_corpus_table
from lanewise.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.building import create_df, collect_sorted_rows
from tests.llm.corpus import create_documents_df, generate_text

INSULTS = ["idiot", "loser", "stupid", "moron", "worthless"]
BENIGN_TEXT = "you are a good person and i need the well known book for 20 people in 2025 or 1 more"
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "L0$3R!": "loser!",
    "stuuuuupid": "stupid",
    "m.o.r.o.n": "moron",
    "w0rthl3sssss": "worthless",
    "i d i o t, yes": "idiot, yes",
    "you are a s t u p i d person": "you are a stupid person",
    "m 0 r 0 n": "moron",
    "gooooood": "good",
}
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_text(n, 30)} {BENIGN_TEXT} {' '.join(rng.sample(INSULTS, 2 * (n % 4 == 0)))}"
        for n in range(400)
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(400)),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
        (400, 0),
    ]
    docs_df = create_documents_df(
        spark,
        [*enumerate(texts), (400, None), (None, "no id"), (1, texts[1])],
        clashing=True,
    )
    return train_toxicity_model(docs_df, create_df(spark, LABEL_SCHEMA, labels))


def test_restores_obfuscated_text_and_only_lowercases_plain_text(spark, model):
    plain_texts = [BENIGN_TEXT, "well-known", "Café 😀 ###", "a", "", "1 2 3", "x\0y"]
    texts = [*OBFUSCATION_CASES, *plain_texts, None, " / ".join(OBFUSCATION_CASES)]
    restored_df = deobfuscate_texts(
        create_documents_df(spark, enumerate(texts)), model.character_costs
    )
    expected = [
        *OBFUSCATION_CASES.values(),
        *map(str.lower, plain_texts),
        "",
        " / ".join(OBFUSCATION_CASES.values()),
    ]
    assert [
        text for _, text in collect_sorted_rows(restored_df, "doc_id", "restored")
    ] == expected


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        # These obfuscated strings are synthetic test data.
        ("stuupid", "stupid"),
        ("iiddiioott", "idiot"),
        ("st up id", "stupid"),
        ("you are a st up id person", "you are a stupid person"),
        ("worth less!", "worthless!"),
        ("stuu pid", "stupid"),
        ("m  o  r  o  n", "moron"),
        ("l \t o\ns     e\r\nr", "loser"),
    ],
)
def test_deobfuscates_doubled_letters_split_words_and_extra_whitespace(
    model, disguised, plain
):
    data, _ = make_deobfuscator(model.character_costs)(
        pa.array([disguised, BENIGN_TEXT, "stu", "pid"])
    )
    assert data.tobytes().decode() == f"{plain} {BENIGN_TEXT} stu pid "


def test_single_letters_are_not_merged_across_texts(model):
    data, offsets = make_deobfuscator(model.character_costs)(
        pa.array(["i d", "i", None, " o t", "m 0 r 0 n", "a"])
    )
    assert (data.tobytes(), offsets.tolist()) == (
        b"i d i   o t moron a ",
        [0, 4, 6, 7, 12, 18, 20],
    )


@pytest.mark.parametrize(
    "span", [b"1d10t", b"l 0 s 3 r", b"g00d", b"aaa$$$", b"w-e-1-1", b"|!1"]
)
def test_viterbi_finds_minimum_cost_path(model, span):
    def compute_path_cost(path: tuple[tuple[bytes, float], ...]) -> float:
        total = sum(channel_cost for _, channel_cost in path)
        context = 0
        for symbol in map(
            deobfuscation._byte_to_symbol,
            b"".join(decoded for decoded, _ in path) + b" ",
        ):
            total += float(model.character_costs[context * 32 + symbol])
            context = (context * 32 + symbol) % 32**3 if symbol else 0
        return total

    best_path = min(product(*build_lattice(span)), key=compute_path_cost)
    assert viterbi(span, memoryview(model.character_costs)) == b"".join(
        decoded for decoded, _ in best_path
    )


def test_obfuscated_and_plain_text_have_equal_scores(spark, model):
    texts = [
        f"{BENIGN_TEXT} idiot stupid",
        f"{BENIGN_TEXT} 1D10T s-t-u-p-i-d",
        BENIGN_TEXT,
        "",
        None,
        f"{generate_text(0, 200_000)} idiot",
    ]
    docs_df = create_documents_df(spark, enumerate(texts), clashing=True)
    plain_score, obfuscated_score, *clean_scores = (
        score
        for _, score in collect_sorted_rows(
            score_toxicity(docs_df, model), "doc_id", "score"
        )
    )
    assert 1 >= plain_score == obfuscated_score >= TOXICITY_THRESHOLD and all(
        0 <= score < 0.1 for score in clean_scores
    )
    clean_df = drop_toxic(docs_df, model)
    assert clean_df.dtypes == docs_df.dtypes and collect_sorted_rows(
        clean_df, "doc_id", "score"
    ) == [(n, "extra") for n in range(2, 6)]


def test_meets_recall_and_precision_targets_on_held_out_documents(spark, data_dir):
    corpus_dir = f"{data_dir}/sf0.1"
    predictions_df = queries.toxicity_scores(spark, corpus_dir).join(
        read_corpus_table(spark, corpus_dir, "labels"), "doc_id"
    )
    confusion = {
        (toxic, predicted): n
        for toxic, predicted, n in collect_sorted_rows(
            predictions_df.where("held_out").groupBy("toxic", "predicted").count()
        )
    }
    assert (
        confusion[1, 1] / (confusion[1, 1] + confusion.get((1, 0), 0)) > 0.85
        and confusion[1, 1] / (confusion[1, 1] + confusion.get((0, 1), 0)) > 0.97
    )


def test_empty_training_set_drops_no_documents(spark):
    model = train_toxicity_model(
        create_documents_df(spark, []), create_df(spark, LABEL_SCHEMA, [])
    )
    assert drop_toxic(create_documents_df(spark, [(1, "1d10t")]), model).count() == 1
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()
