"""Tests for secret scanning. All keys, tokens and passwords are fake, and most are randomly generated."""

import random
import re
import string

import pytest

from lanewise.llm import secret_scan
from lanewise.llm.secret_scan import (
    find_candidates,
    redact_secrets,
    scan_secrets,
    score_findings,
    train_secret_model,
)
from tests.building import create_df, collect_sorted_rows
from tests.llm.corpus import create_documents_df

WORDS = [
    "account",
    "builder",
    "cache",
    "default",
    "factory",
    "handler",
    "manager",
    "request",
    "service",
    "user",
]
FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
KEY = "q7Zt0LxW4vNc8RbY2mKd5HsE"
HASH = "3f9a0c7be14d62a85b07c9e3d1f48a6b20c5e7d9"


def generate_findings(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)

    def generate_finding() -> tuple:
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        digest = "".join(rng.choices("0123456789abcdef", k=40))
        identifier = "".join(rng.choices(WORDS, k=4))
        random_letters = "".join(rng.choices(string.ascii_lowercase, k=len(identifier)))
        return rng.choice(
            [
                (key, "we use ", " here", "src/app.py", True),
                (key, "we use ", " here", "tests/app.py", False),
                (digest, 'token = "', '"', "src/app.py", True),
                (digest, 'checksum = "', '"', "src/app.py", False),
                (random_letters, "we use ", " here", "src/app.py", True),
                (identifier, "we use ", " here", "src/app.py", False),
            ]
        )

    return [generate_finding() for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "", "", "", True),
        ("", "", "", "", True),
        (KEY,),
        (KEY, None, None, None, True),
    ]
    return train_secret_model(
        create_df(spark, FINDING_SCHEMA, generate_findings(0, 600) + edge_cases), WORDS
    )


def test_classifies_held_out_findings_by_value_context_and_path(spark, model):
    scored_df = score_findings(
        create_df(spark, FINDING_SCHEMA, generate_findings(1, 500)), model
    )
    assert (
        scored_df.where("(score >= 0.5) = is_secret and score between 0 and 1").count()
        >= 490
    )


def test_candidates_include_exact_offsets_and_context(spark):
    text = f"😀 é {KEY} short words, Password: 'hunter2!' db://me:pa55@host {KEY} {'a' * 16}.{'b' * 16}== end."
    docs_df = create_documents_df(
        spark,
        [(1, text, "p"), (1, text, "p"), (2, None), (3, ""), (None, KEY)],
        clashing=True,
    )
    candidates = collect_sorted_rows(find_candidates(docs_df, "source"))
    assert candidates[0] == (None, 0, KEY, "", "", "")
    assert [row[2] for row in candidates[1:]] == [
        KEY,
        "hunter2!",
        "pa55",
        KEY,
        f"{'a' * 16}.{'b' * 16}==",
    ]
    for _, start, value, before, after, _ in candidates[1:]:
        assert (
            before
            and after
            and text[start - len(before) :].startswith(before + value + after)
        )


def test_reports_and_redacts_secrets_without_false_positives(spark, model, capsys):
    text = f'we use {KEY} here and we use defaultcacheuserfactory here; token = "{HASH}" {"." * 30} checksum = "{HASH}"'
    long_text = "word " * 200_000 + "user" * 50_000
    rows = [
        (1, text, "src/app.py"),
        (2, f"we use {KEY} here", "tests/app.py"),
        (3, None),
        (4, ""),
    ]
    rows.append((5, long_text, "src/a.py"))
    docs_df = create_documents_df(spark, rows, clashing=True)
    findings_df = scan_secrets(docs_df, model, "source")
    redacted_df = redact_secrets(docs_df, model, "source")
    assert collect_sorted_rows(
        findings_df.where("is_secret"), "doc_id", "start", "length"
    ) == [(1, 7, 24), (1, text.index(HASH), 40)]
    assert redacted_df.dtypes == docs_df.dtypes and collect_sorted_rows(
        redacted_df, "doc_id", "text"
    ) == [
        (1, text.replace(KEY, "[SECRET]").replace(HASH, "[SECRET]", 1)),
        *(row[:2] for row in rows[1:]),
    ]
    findings_df.explain()
    redacted_df.explain()
    assert not re.search("Python|Pandas|Arrow|UDF", capsys.readouterr().out)


def test_common_words_are_ranked_by_document_frequency(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, "rare rare rare The cat"),
            (2, "the cat, an"),
            (3, "the extraordinarily"),
            (4, None),
        ],
    )
    assert secret_scan.common_words(docs_df, 2) == ["the", "cat"]


def test_empty_training_set_flags_all_candidates(spark):
    model = train_secret_model(
        create_df(spark, FINDING_SCHEMA, []),
        secret_scan.common_words(create_documents_df(spark, [])),
    )
    assert collect_sorted_rows(
        scan_secrets(create_documents_df(spark, [(1, KEY)]), model, "source")
    ) == [(1, 0, 24, 1.0, True)]
    assert scan_secrets(create_documents_df(spark, []), model, "source").isEmpty()
