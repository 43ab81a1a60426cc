"""Sequencing QC queries for lanes, pools, barcodes and failed flow cells."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import audits, barcode_audits, lanes
from lanewise.operators.lineage import get_flow_cell_results
from lanewise.sources.catalog import Catalog
from lanewise.sources.tables import read_table


def lane_qc_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize yield, Q30 fractions and uncalled bases per lane."""
    return lanes.summarize_lanes(get_flow_cell_results(Catalog.read(spark, folder)))


def lane_pool_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each run's actual and planned share of its lane, flagging runs underrepresented in the pool."""
    return lanes.compute_pool_balance(
        get_flow_cell_results(Catalog.read(spark, folder))
    )


def lane_quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find low-quality outliers within each lane, which suggest a library problem rather than a flow cell problem."""
    return lanes.find_quality_outliers(
        get_flow_cell_results(Catalog.read(spark, folder))
    )


def approx_quality_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the Q30 fraction per read length, for setting control limits."""
    return lanes.estimate_q30_percentiles(read_table(spark, folder, "seq_results"))


def index_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs whose entered barcodes differ from the registered index, with the likely data entry error."""
    return barcode_audits.find_index_mismatches(read_table(spark, folder, "runs"))


def index_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of runs on the same lane whose reads cannot be demultiplexed by barcode."""
    return barcode_audits.find_index_collisions(Catalog.read(spark, folder))


def failed_flow_cell_impact(spark: SparkSession, folder: str) -> DataFrame:
    """List the jobs affected by each failed flow cell and count their libraries that still have no usable data."""
    return audits.failed_flow_cell_impact(Catalog.read(spark, folder))
