"""Queries that apply the corpus operators to full tables with the project's settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.folders import scratch_folder
from lanewise.llm.chat_format import (
    TURNS_PER_PART,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from lanewise.llm.curriculum import plan_mix, sharpening_schedule
from lanewise.llm.decontamination import mark_contaminated
from lanewise.llm.exact_duplicates import mark_exact_duplicates
from lanewise.llm.language_model import score_texts, train_language_model
from lanewise.llm.near_duplicates import SimilarityJoin, mark_near_duplicates
from lanewise.llm.tables import read_corpus_table
from lanewise.llm.text import in_fold, collapse_whitespace
from lanewise.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from lanewise.llm.url_filter import (
    Rule,
    build_host_graph,
    compute_host_reputation,
    classify_urls,
    select_seed_hosts,
)
from lanewise.llm.warc.pages import archive_pages, list_pages

# Weights assigned to the sources in round-robin order.
SOURCE_WEIGHTS = (1, 2, 3)

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, keep flag and SHA-256 of its whitespace-normalized text."""
    digest = F.sha2(collapse_whitespace("text"), 256).alias("text_sha256")
    return mark_exact_duplicates(
        read_corpus_table(spark, folder, "documents"), carry=[digest]
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component at 85% Jaccard similarity on three-word shingles."""
    config = SimilarityJoin(shingle_words=3, threshold=0.85)
    return mark_near_duplicates(
        read_corpus_table(spark, folder, "documents"), config
    ).drop("text_hash")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the documents, with 10% held out."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(0, of=10)
    model = train_language_model(docs.where(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the documents and two thirds of their labels, holding out the rest for evaluation."""
    labels = read_corpus_table(spark, folder, "labels").where(~_label_is_held_out())
    return train_toxicity_model(read_corpus_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score from 0 to 1, with ``predicted`` = 1 at or above the rejection threshold."""
    scored = score_toxicity(
        read_corpus_table(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _label_is_held_out().alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words a corpus-sized curriculum takes from each document, ordered by first use."""
    docs = read_corpus_table(spark, folder, "documents")
    plan = plan_mix(docs, sharpening_schedule(docs, SOURCE_WEIGHTS))
    return plan.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and identify the match."""
    return mark_contaminated(
        *(read_corpus_table(spark, folder, name) for name in ("documents", "benchmark"))
    )


def archived_pages(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Archive all pages, by default to the shared scratch folder, and list the archives' contents."""
    output_path = output_path or scratch_folder(spark, "archives")
    archive_pages(read_corpus_table(spark, folder, "pages"), output_path)
    return list_pages(spark, output_path)


def url_verdicts(pages: DataFrame, crawl: DataFrame) -> DataFrame:
    """Classify each page using ``URL_RULES`` and the links in the ``html`` of a crawl, which may be the same pages."""
    return classify_urls(
        pages,
        URL_RULES,
        compute_host_reputation(
            build_host_graph(crawl), select_seed_hosts(pages, URL_RULES)
        ),
    )


def chat_digests(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Format each conversation and compute round-trip digests for verifying that no turn was lost or injected.

    Each part is parsed independently. Digests of separate parts cannot be combined, so the parsed texts of a multi-part
    conversation are concatenated before hashing.
    """
    parts = format_conversations(turns, turns_per_part=turns_per_part)
    parsed = parts.withColumns(
        {"turns": parse_turns("formatted"), "learned": extract_loss_text("segments")}
    ).selectExpr(
        "*",
        "bigint(size(turns)) as n_turns",
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '') as said",
        "bigint(length(formatted)) as formatted_chars",
    )
    concat_exprs = (
        f"array_join(sort_array(collect_list((part, {name}))).{name}, '') {name}"
        for name in ("said", "learned")
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("n_turns", "formatted_chars"))
    reassembled = (
        parsed.where("n_parts > 1")
        .groupBy("conv_id", "valid", "complete")
        .agg(*map(F.expr, concat_exprs), *sum_exprs)
    )
    conversations = (
        parsed.where("n_parts = 1").select(reassembled.columns).union(reassembled)
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(said, 256) as turns_sha256",
        "bigint(length(learned)) as loss_chars",
        "sha2(learned, 256) as loss_sha256",
        "formatted_chars",
        "valid",
        "complete",
    )


def _label_is_held_out() -> Column:
    return in_fold(1, of=3)
