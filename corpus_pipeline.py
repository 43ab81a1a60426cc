"""Build a training mix from raw documents with four filter stages and a curriculum mixing stage.

Each stage takes the Spark session, the output of the previous stage, and the directory of the corpus tables. The
filters preserve their input columns. Null and duplicate handling is documented on each operator in
``lanewise.llm``.
"""

from pyspark.sql import DataFrame, SparkSession

from lanewise.distributed.materialize import materialize_to_parquet
from lanewise.llm.curriculum import mix_sources, sharpening_schedule
from lanewise.llm.decontamination import drop_contaminated
from lanewise.llm.exact_duplicates import drop_exact_duplicates
from lanewise.llm.near_duplicates import drop_near_duplicates
from lanewise.llm.queries import SOURCE_WEIGHTS, toxicity_model
from lanewise.llm.tables import read_corpus_table
from lanewise.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% similarity threshold on five-word shingles."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and sort them by training ``position``."""
    return mix_sources(docs, sharpening_schedule(docs, SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
