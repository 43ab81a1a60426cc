"""Helpers for building small test tables. All names, hosts and paths in the tests are synthetic."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from decimal import Decimal
from functools import cache
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewise import Catalog
from lanewise.functions.quality import QUALITY_COUNT_COLUMNS
from lanewise.sources.schemas import TABLE_SCHEMAS, to_ddl


@cache
def _parse_schema(columns: str) -> StructType:
    return StructType.fromDDL(columns)


def _to_arrow_table(columns: str, rows: Iterable[dict | Sequence]) -> pa.Table:
    schema = _parse_schema(columns)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, columns: str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(columns, rows), _parse_schema(columns))


def table(spark: SparkSession, name: str, rows: Iterable[dict | Sequence]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return create_df(spark, to_ddl(TABLE_SCHEMAS[name]), rows)


def add_parquet_file(folder: Path, name: str, rows: Iterable[dict | Sequence]) -> None:
    """Append rows to the named table in ``folder`` as a new Parquet file."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(to_ddl(TABLE_SCHEMAS[name]), rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def make_rawdata_entry(
    path: str = "/v/r",
    path_idx: int | None = 1,
    server: str | None = "h",
    is_final: int = 1,
) -> dict:
    """Build one element of a result's ``rawdata`` array."""
    return {
        "is_final": is_final,
        "rawdata_path_idx": path_idx,
        "server_ip": server,
        "rawdata_path": path,
    }


class LabBuilder:
    """Builds catalog test data. With the default values, a library is included in reports and passes QC."""

    def __init__(self):
        self.rows: dict[str, list[dict]] = defaultdict(list)
        self._ids = count(1000)

    def add(self, name: str, **columns) -> dict:
        """Add one row without applying defaults."""
        self.rows[name].append(columns)
        return columns

    def job(self, idx: int, merges: str | None = None, **columns) -> int:
        """Add a job (analysis group) with its own service, project and delivery IDs."""
        foreign_keys = {
            "service_idx": idx,
            "project_idx": idx,
            "auto_delivery_group_idx": idx,
        }
        self.add(
            "analysis_groups",
            analysis_group_idx=idx,
            merge_analysis_group_indexes=merges,
            **foreign_keys | columns,
        )
        return idx

    def library(
        self,
        job: int,
        name: str | None,
        samples: Sequence[str | None] = ("s",),
        **columns,
    ) -> int:
        """Add a prepared library and its samples, linked to the job's delivery."""
        idx = next(self._ids)
        defaults = {"library_output": Decimal(1), "is_pure": 0, "started_by": ["t"]}
        self.add("libraries", library_idx=idx, library_name=name, **defaults | columns)
        for sample in samples:
            self.add(
                "samples",
                sample_idx=next(self._ids),
                delivery_name=sample,
                sample_qc_idx=1,
                library_idx=idx,
            )
        self.add(
            "delivery_details",
            auto_delivery_group_idx=job,
            library_idx=idx,
            request_read="PE150",
            status="대기",
        )
        return idx

    def flow_cell(
        self,
        read_mode: str | None = "PE150",
        status: str | None = "완료",
        name: str | None = "FC1",
    ) -> int:
        """Add a run group representing a flow cell."""
        idx = next(self._ids)
        self.add(
            "run_groups",
            run_group_idx=idx,
            read_mode=read_mode,
            flow_cell_id=name,
            status=status,
        )
        return idx

    def run(self, job: int, library: int, *flow_cells: int, **columns) -> int:
        """Add a run of a library for a job, on the given flow cells or on a new one."""
        idx = next(self._ids)
        defaults = {
            "lane": 1,
            "is_use": 1,
            "planned_output": Decimal(1),
            "r2_report_path": "r2.html",
        }
        self.add("runs", run_idx=idx, **defaults | columns)
        self.add(
            "analyses",
            analysis_idx=idx,
            analysis_group_idx=job,
            is_pure=0,
            library_idx=library,
            run_idx=idx,
        )
        for flow_cell in flow_cells or [self.flow_cell()]:
            self.add("run_run_group", run_idx=idx, run_group_idx=flow_cell)
        return idx

    def result(
        self,
        run: int | None,
        bases: int | None = 200,
        counts: Sequence = (90, 90, 95, 95),
        lengths: Sequence = (150, 150),
        **columns,
    ) -> dict:
        """Add a sequencing result for a run. ``counts`` holds the Q30 R1, Q30 R2, Q20 R1 and Q20 R2 base counts."""
        defaults = {
            "seq_idx": next(self._ids),
            "totalreads": 100,
            "n_count": 0,
            "rawdata": [make_rawdata_entry()],
        }
        metrics = dict(
            zip(QUALITY_COUNT_COLUMNS, counts, strict=True),
            readlength_1=lengths[0],
            readlength_2=lengths[1],
        )
        return self.add(
            "seq_results", run_idx=run, totalbases=bases, **defaults | metrics | columns
        )

    def sequenced(self, job: int, name: str | None, **columns) -> int:
        """Add a library with one run and one result."""
        library = self.library(job, name, **columns)
        self.result(self.run(job, library))
        return library

    def catalog(self, spark: SparkSession) -> Catalog:
        """Build a catalog from a snapshot of the rows added so far."""
        rows = {name: list(rows) for name, rows in self.rows.items()}
        return Catalog(lambda name: table(spark, name, rows.get(name, [])))

    def write(self, folder: Path) -> str:
        """Write all tables, including empty ones, to ``folder``."""
        for name in TABLE_SCHEMAS:
            add_parquet_file(folder, name, self.rows[name])
        return str(folder)
