"""Transfer plans: ordered steps that create each sample's folder and copy its files into it.

Plans are rows rather than shell scripts, which prevents command injection from manifest content.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.distributed.joins import fanout_join, skew_join
from lanewise.distributed.materialize import checkpoint
from lanewise.distributed.ordering import with_row_number
from lanewise.distributed.rollup import reaggregate_measures, roll_up
from lanewise.functions.paths import Remote, is_safe_folder_name, sample_folder
from lanewise.functions.quality import PASSED, DEFAULT_QC_THRESHOLDS, QcThresholds
from lanewise.operators.libraries import evaluate_qc, quality_measures
from lanewise.operators.lineage import LIBRARY_KEY, sequenced_facts
from lanewise.operators.manifests import (
    SAMPLE_KEY,
    deduplicate_locations,
    entry_order,
    get_manifest_locations,
    get_records_with_valid_id,
)
from lanewise.operators.report import libraries_due, reportable_groups
from lanewise.sources.catalog import Catalog


def build_transfer_steps(
    parsed: DataFrame, remote: Remote, *, distinct: bool = False
) -> DataFrame:
    """Build a plan from parsed manifests: each block has a ``directory`` step, then one ``copy`` step per location.

    Each record produces a block with the locations of all records sharing its sample id, so an id on k records
    yields k identical blocks. With ``distinct``, samples and their directories are deduplicated per manifest.
    """
    blocks = get_records_with_valid_id(parsed).select(*SAMPLE_KEY, "row_no")
    locations = get_manifest_locations(parsed)
    if distinct:
        blocks = blocks.groupBy(*SAMPLE_KEY).agg(F.min("row_no").alias("row_no"))
        copies = deduplicate_locations(locations).select(
            *SAMPLE_KEY, "dir_path", "first_entry"
        )
    else:
        copies = locations.select(
            *SAMPLE_KEY, "dir_path", entry_order().alias("first_entry")
        )
    blocks = checkpoint(
        with_row_number(blocks, ["manifest_name"], ["row_no"], "block_no")
    )
    copies = checkpoint(with_row_number(copies, SAMPLE_KEY, ["first_entry"], "copy_no"))

    directory_steps = blocks.withColumn("copy_no", F.lit(0))
    return directory_steps.unionByName(
        fanout_join(blocks, copies, SAMPLE_KEY), allowMissingColumns=True
    ).select(
        "manifest_name",
        F.col("block_no").cast("int"),
        F.expr("int(copy_no + 1) as step_no"),
        "sample_id",
        F.expr("if(copy_no = 0, 'directory', 'copy') as action"),
        remote.source("dir_path", "sample_id").alias("source"),
        sample_folder("sample_id").alias("destination"),
    )


def build_catalog_transfer_steps(
    catalog: Catalog, remote: Remote, thresholds: QcThresholds = DEFAULT_QC_THRESHOLDS
) -> DataFrame:
    """Plan one copy per directory for each library that is due for delivery and has passed QC, without a manifest."""
    keys = [*LIBRARY_KEY, "library_name"]
    measures = quality_measures()
    measures_by_path = checkpoint(
        roll_up(sequenced_facts(catalog), [*keys, "rawdata_path"], measures)
    )
    passed_libraries = evaluate_qc(
        roll_up(measures_by_path, keys, reaggregate_measures(measures)), thresholds
    ).where((F.col("qc_result") == PASSED) & is_safe_folder_name("library_name"))
    due_libraries = libraries_due(reportable_groups(catalog), catalog.delivery_details)
    paths = measures_by_path.where("rawdata_path is not null").select(
        *keys, "rawdata_path"
    )
    paths = skew_join(
        paths,
        passed_libraries.join(due_libraries, LIBRARY_KEY, "left_semi"),
        LIBRARY_KEY,
        "left_semi",
    )
    return with_row_number(paths, LIBRARY_KEY, ["rawdata_path"], "copy_no").select(
        *LIBRARY_KEY,
        F.col("copy_no").cast("int"),
        remote.source("rawdata_path", "library_name").alias("source"),
        sample_folder("library_name").alias("destination"),
    )
