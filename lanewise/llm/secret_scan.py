"""Detect credentials in text using built-in Spark functions.

Broad regexes extract *candidates*: long tokens, and short ones that appear where a password would. Most are false
positives, such as long words, checksums and placeholders. A random forest trained on labelled findings classifies them
by length, character-class transitions, dictionary coverage, document path and surrounding words. The forest is trained
with Spark ML and compiled to a single SQL expression, so scanning only needs the model's text representation.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.distributed.materialize import (
    with_expensive_columns,
    materialize_to_parquet,
)
from lanewise.functions import ColumnOrName, as_column
from lanewise.llm.text import doc_id, coalesce_empty, text_hash

SECRET_THRESHOLD = 0.5

# Maximum number of labelled findings per class used for training.
MAX_FINDINGS = 20_000

DICTIONARY_WORDS = 2_000

# Keywords in a candidate's context or path that make a secret more or less likely.
SECRET_WORDS = (
    "auth",
    "bearer",
    "credential",
    "key",
    "passw",
    "private",
    "pwd",
    "secret",
    "token",
)
HARMLESS_WORDS = (
    "checksum",
    "commit",
    "digest",
    "etag",
    "example",
    "hash",
    "md5",
    "revision",
    "sha1",
    "sha256",
    "uuid",
)
SENSITIVE_PATHS = (
    "config",
    "credential",
    "deploy",
    "env",
    "prod",
    "secret",
    "settings",
)
SAMPLE_PATHS = ("doc", "example", "fixture", "lock", "mock", "readme", "sample", "test")

CONTEXT_CHARS = 24

_LONG_TOKEN = r"(?<![\w+/-])[\w+/-]{16,}+(?:\.[\w+/-]{16,}+)*+={0,2}"
_ASSIGNMENT = r"""(?i:passw(?:or)?d|pwd|secret|token|key)["']? ?[=:] ?["']?"""
# The first two lookbehinds are only an optimization: they skip the expensive third one at nearly all positions.
_PASSWORD = rf"""(?<=[=:"' ])(?<=[=:].{{0,2}})(?<={_ASSIGNMENT})[^\s"',;]{{6,}}+"""
_URL_PASSWORD = r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s/@]{3,256}+(?=@)"
CANDIDATE_PATTERN = f"{_PASSWORD}|{_URL_PASSWORD}|{_LONG_TOKEN}"


@dataclass(frozen=True)
class SecretModel:
    """A random forest compiled to SQL over a ``features`` struct, and the dictionary used to compute the features."""

    forest: str
    dictionary: tuple[str, ...]


def common_words(docs: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """Build a language-agnostic dictionary of the 3- to 12-letter ASCII words with the highest document frequency."""
    words = F.array_distinct(
        F.regexp_extract_all(
            "text", F.lit("(?<![A-Za-z])[A-Za-z]{3,12}+(?![A-Za-z])"), 0
        )
    )
    counts = (
        docs.select(F.explode(words).alias("word"))
        .groupBy(F.lower("word").alias("word"))
        .count()
    )
    return [row.word for row in counts.orderBy(F.desc("count"), "word").take(size)]


def find_candidates(docs: DataFrame, path: ColumnOrName) -> DataFrame:
    """Extract candidate secrets, which are the findings to label for training.

    Returns ``doc_id``, the zero-based ``start`` offset, ``value``, the ``before`` and ``after`` context, and ``path``.
    Null texts yield no candidates, null paths become empty strings, and duplicate rows count once.
    """
    key_cols = ["doc_id", "text_hash", "path"]
    texts = docs.select(
        doc_id(), text_hash(), coalesce_empty(path), _split_on_candidates()
    ).toDF(*key_cols, "pieces")
    candidates = texts.select(
        *key_cols, F.posexplode(_candidates(F.col("pieces"))).alias("number", "found")
    )
    doc_window = Window.partitionBy(*key_cols).orderBy("number")
    start = F.sum(F.col("found.gap") + F.length("found.value")).over(
        doc_window
    ) - F.length("found.value")
    return candidates.distinct().select(
        "doc_id",
        start.alias("start"),
        "found.value",
        "found.before",
        "found.after",
        "path",
    )


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str],
    *,
    n_trees: int = 20,
    max_depth: int = 8,
    max_findings: int = MAX_FINDINGS,
) -> SecretModel:
    """Train a random forest on rows of ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Findings with no value or label are ignored, and duplicates count once. With no training data, the model has seen no
    false positives and classifies every candidate as a secret.
    """
    context_cols = [
        coalesce_empty(name).alias(name) for name in ("before", "after", "path")
    ]
    findings = (
        findings.where("value != ''")
        .select("value", *context_cols, F.col("is_secret").cast("int"))
        .distinct()
    )
    features = _build_features(
        F.struct("value", "before", "after"), F.col("path"), dictionary
    )
    hashed = materialize_to_parquet(
        findings.withColumn(
            "lot", F.xxhash64("value", "before", "after", "path", "is_secret")
        )
    )
    positives, negatives = (
        hashed.where(F.col("is_secret") == label).orderBy("lot").limit(max_findings)
        for label in (1, 0)
    )
    # Spark's per-tree sampling depends on partition and row order, so use one sorted partition for reproducibility.
    sample = positives.union(negatives).repartition(1).sortWithinPartitions("lot")
    examples = materialize_to_parquet(
        sample.select(features.alias("features"), "is_secret").select(
            "features.*", "is_secret"
        )
    )
    if examples.isEmpty():
        return SecretModel("1d", tuple(dictionary))

    feature_names = examples.columns[:-1]
    # With 0/1 labels, a regression tree makes the same splits as Gini impurity, and its leaves hold the probability of
    # the positive class.
    regressor = RandomForestRegressor(
        labelCol="is_secret",
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=2,
        seed=0,
    )
    forest = regressor.fit(
        VectorAssembler(inputCols=feature_names, outputCol="features").transform(
            examples.coalesce(1)
        )
    )
    tree_exprs = (
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), feature_names)
        for tree in forest.trees
    )
    return SecretModel(f"({' + '.join(tree_exprs)}) / {n_trees}", tuple(dictionary))


def score_findings(findings: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``score``, the probability of being a secret, to rows of ``value``, ``before``, ``after`` and ``path``."""
    candidate = F.struct(
        *(coalesce_empty(name).alias(name) for name in ("value", "before", "after"))
    )
    features = _build_features(candidate, coalesce_empty("path"), model.dictionary)
    packed = findings.drop("score").select(
        F.struct("*").alias("finding"), F.explode(F.array(features)).alias("features")
    )
    return packed.selectExpr(
        "finding.*",
        f"transform(array(features), features -> {model.forest})[0] as score",
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: ColumnOrName,
    threshold: float = SECRET_THRESHOLD,
) -> DataFrame:
    """Return each candidate's ``doc_id``, ``start``, ``length``, ``score`` and ``is_secret``, omitting its value."""
    scored = score_findings(find_candidates(docs, path), model)
    is_secret = F.col("score") >= threshold
    return scored.select(
        "doc_id",
        "start",
        F.length("value").alias("length"),
        "score",
        is_secret.alias("is_secret"),
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: ColumnOrName,
    threshold: float = SECRET_THRESHOLD,
    replacement: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``replacement``, without a shuffle. Preserves all rows and null texts."""

    def redact_segment(segment: Column, score: Column) -> Column:
        return F.concat_ws(
            "",
            segment["gap"],
            F.when(score >= threshold, replacement).otherwise(segment["value"]),
        )

    packed = docs.select(
        F.struct("*").alias("doc"),
        coalesce_empty(path).alias("path"),
        _split_on_candidates().alias("pieces"),
    )
    features = F.transform(
        _candidates(F.col("pieces")),
        lambda candidate: _build_features(candidate, F.col("path"), model.dictionary),
    )
    scores = F.expr(f"transform(described, features -> {model.forest})")
    redacted_text = F.array_join(F.zip_with("pieces", scores, redact_segment), "")
    packed = with_expensive_columns(packed, {"described": features})
    return packed.select(
        F.col("doc").withField("text", redacted_text).alias("doc")
    ).select("doc.*")


def _split_on_candidates() -> Column:
    """Split the text into structs of a candidate ``value`` and its preceding ``gap``. The last ``value`` is null."""
    gaps = F.split("text", CANDIDATE_PATTERN)
    values = F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)
    return F.zip_with(
        gaps,
        values,
        lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")),
    )


def _candidates(segments: Column) -> Column:
    def with_context(segment: Column, index: Column) -> Column:
        return F.struct(
            F.length(segment["gap"]).alias("gap"),
            segment["value"].alias("value"),
            F.right(segment["gap"], F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(F.get(segments, index + 1)["gap"], F.lit(CONTEXT_CHARS)).alias(
                "after"
            ),
        )

    return F.transform(F.slice(segments, 1, F.size(segments) - 1), with_context)


def _build_features(
    candidate: Column, path: Column, dictionary: Sequence[str]
) -> Column:
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def contains_any(text: ColumnOrName, words: Sequence[str]) -> Column:
        return as_column(text).rlike(f"(?i){'|'.join(words)}")

    length = F.greatest(F.length(value), F.lit(1))
    features = {
        "length": F.length(value),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "hex_digits": match_ratio("[0-9a-fA-F]"),
        "symbols": match_ratio("[^0-9a-zA-Z]"),
        "transitions": match_ratio("[0-9]+|[a-z]+|[A-Z]+|[^0-9a-zA-Z]+") - 1 / length,
        "variety": F.size(F.array_distinct(F.split(value, ""))),
        "dictionary_coverage": 1
        - F.length(F.regexp_replace(F.lower(value), _build_trie_regex(dictionary), ""))
        / length,
        "is_assigned": before.rlike("""[=:] ?["']?\\z"""),
        "secret_word_before": contains_any(before, SECRET_WORDS),
        "harmless_word_near": contains_any(
            F.concat_ws(" ", before, after), HARMLESS_WORDS
        ),
        "sensitive_path": contains_any(path, SENSITIVE_PATHS),
        "sample_path": contains_any(path, SAMPLE_PATHS),
    }
    return F.struct(
        *(feature.cast("double").alias(name) for name, feature in features.items())
    )


def _build_trie_regex(words: Sequence[str]) -> str:
    """Build a longest-match regex for ``words``, factoring out common prefixes for speed."""
    branches = [
        (
            re.escape(first_char) + _build_trie_regex([word[1:] for word in group])
            if first_char
            else ""
        )
        for first_char, group in groupby(
            sorted({word.lower() for word in words}, reverse=True),
            lambda word: word[:1],
        )
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches) or '(?!)'})"


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert a Spark ML tree's debug string to SQL. Each node is a leaf or an ``If`` branch followed by ``Else``."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{float(line.removeprefix('Predict: '))}d"
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines, feature_names)
    next(lines)
    return f"if(features.{feature_names[int(feature_index)]} <= {float(threshold)}d, {left_sql}, {_tree_to_sql(lines, feature_names)})"
