"""Parse manifests: CSV downloads that list the storage directories containing each sample's files.

A manifest has a header, a sub-header that is dropped, and then one record per sample. Column order varies between
files. Values are never trimmed or cast, so an id such as ``007`` is preserved.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.joins import skew_join
from lanewise.distributed.materialize import checkpoint, with_expensive_columns
from lanewise.functions.csv_text import cell_text, split_csv_fields, split_csv_records
from lanewise.functions.paths import is_safe_folder_name, location_path
from lanewise.sources.manifests import MANIFEST_PREFIX

# The headers of the two required columns: the sample id and its locations.
SAMPLE_HEADER = "대상정보"
LOCATIONS_HEADER = "데이터"

SAMPLE_KEY = ["manifest_name", "sample_id"]


def parse_manifests(
    files: DataFrame, prefix: str = MANIFEST_PREFIX, *, sub_headers: int = 1
) -> DataFrame:
    """Parse files whose names start with ``prefix`` into numbered records, with any validation error in ``fault``.

    A file missing a required column produces a single row with ``row_no`` 0. Other functions in this module
    take the parsed result, so a job only parses its files once.
    """
    header = F.transform(split_csv_fields(F.get("records", 0)), cell_text)
    split_files = (
        files.where(F.col("manifest_name").startswith(prefix))
        .select("manifest_name", split_csv_records("csv_text").alias("records"))
        .withColumn("header", header)
        .select(
            "manifest_name",
            F.array_position("header", SAMPLE_HEADER).cast("int").alias("id_at"),
            F.array_position("header", LOCATIONS_HEADER)
            .cast("int")
            .alias("locations_at"),
            F.array_remove(
                F.slice("records", 2 + sub_headers, F.size("records")), ""
            ).alias("records"),
        )
    )
    has_required_columns = "id_at > 0 and locations_at > 0"
    explode_expr = (
        f"posexplode(if({has_required_columns}, records, array(null))) as (at, record)"
    )
    field_exprs = {
        "sample_id": "get(cells, id_at - 1)",
        "locations": "get(cells, locations_at - 1)",
    }
    # Only record splitting needs the whole file. Rebalance the records across partitions for the remaining work.
    rebalanced = split_files.selectExpr(
        "manifest_name", "id_at", "locations_at", explode_expr
    ).hint("rebalance")
    records = with_expensive_columns(
        rebalanced.withColumn("cells", split_csv_fields("record")),
        {name: cell_text(F.expr(expr)) for name, expr in field_exprs.items()},
    ).selectExpr(
        "manifest_name",
        f"if({has_required_columns}, at + 1, 0) as row_no",
        *field_exprs,
    )
    validation_error = (
        F.when(F.col("row_no") == 0, "missing_column")
        .when(F.isnull("sample_id"), "missing_id")
        .when(~is_safe_folder_name("sample_id"), "unsafe_id")
        .when(F.isnull("locations"), "no_locations")
    )
    return records.withColumn("fault", validation_error)


def get_manifest_records(parsed: DataFrame) -> DataFrame:
    """Return all records from readable files, including those that failed validation."""
    return parsed.where("row_no > 0").drop("fault")


def get_records_with_valid_id(parsed: DataFrame) -> DataFrame:
    """Return the records whose sample id is a safe folder name."""
    return parsed.where(is_safe_folder_name("sample_id"))


def _explode_entries(parsed: DataFrame) -> DataFrame:
    lines = F.posexplode(F.split("locations", "\n")).alias("pos", "entry_text")
    return (
        get_records_with_valid_id(parsed)
        .select(*SAMPLE_KEY, "row_no", lines)
        .withColumn("pos", F.col("pos") + 1)
    )


def get_manifest_locations(parsed: DataFrame) -> DataFrame:
    """Return one row per ``host:path`` entry of a valid record, keeping the directory and dropping the host."""
    valid_entries = _explode_entries(parsed).where(F.col("entry_text").contains(":"))
    return valid_entries.select(
        "manifest_name",
        "row_no",
        "pos",
        "sample_id",
        location_path("entry_text").alias("dir_path"),
    )


def get_manifest_rejects(parsed: DataFrame) -> DataFrame:
    """Return the invalid files, records and entries. ``row_no`` and ``pos`` are 0 where they don't apply."""
    records = parsed.where("fault is not null").selectExpr(
        "manifest_name", "row_no", "0 as pos", "fault as reason", "sample_id"
    )
    entries = (
        _explode_entries(parsed)
        .where(~F.col("entry_text").contains(":"))
        .withColumn("reason", F.lit("no_colon"))
    )
    return records.unionByName(entries, allowMissingColumns=True)


def summarize_manifest_files(
    files: DataFrame, prefix: str = MANIFEST_PREFIX
) -> DataFrame:
    """Return each file's ``state`` (``ignored``, ``unreadable`` or ``usable``) and record, location and reject counts.

    For a duplicate manifest, ``copy_of`` is the first name in sort order with identical content. Planning both would
    fetch every file twice.
    """
    parsed = checkpoint(parse_manifests(files, prefix))
    findings = (
        parsed.selectExpr(
            "manifest_name", "if(row_no = 0, 'unreadable', 'n_records') as finding"
        )
        .unionByName(
            get_manifest_locations(parsed).selectExpr(
                "manifest_name", "'n_locations' as finding"
            )
        )
        .unionByName(
            get_manifest_rejects(parsed).selectExpr(
                "manifest_name", "'n_rejects' as finding"
            )
        )
    )
    count_columns = ["n_records", "n_locations", "n_rejects"]
    counts = (
        findings.groupBy("manifest_name")
        .pivot("finding", ["unreadable", *count_columns])
        .count()
    )

    digest = F.when(F.col("manifest_name").startswith(prefix), F.sha2("csv_text", 256))
    digests = checkpoint(files.select("manifest_name", digest.alias("digest")))
    originals = digests.groupBy("digest").agg(F.min("manifest_name").alias("original"))
    state = "case when digest is null then 'ignored' when unreadable > 0 then 'unreadable' else 'usable' end as state"
    return (
        skew_join(digests, originals, "digest", "left")
        .join(counts, "manifest_name", "left")
        .selectExpr(
            "manifest_name",
            state,
            *count_columns,
            "nullif(original, manifest_name) as copy_of",
        )
        .fillna(0)
    )


def entry_order() -> Column:
    """Encode a location's ``row_no`` and ``pos`` as a single sort key that preserves the pair's ordering."""
    return F.expr("shiftleft(bigint(row_no), 32) + pos")


def deduplicate_locations(locations: DataFrame) -> DataFrame:
    """Deduplicate by manifest, sample and directory, keeping the first and last :func:`entry_order`."""
    sort_key = entry_order()
    return locations.groupBy(*SAMPLE_KEY, "dir_path").agg(
        F.min(sort_key).alias("first_entry"), F.max(sort_key).alias("last_entry")
    )
