"""Helpers shared by the tests."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.sources.tables import SCHEMAS, table_path

# Forces small tables through the large-scale code paths: slicing, chunking, sharding, no broadcast.
SIMULATED_SCALE_CONF = {
    "spark.shelfrank.rowsPerGroup": 20,
    "spark.shelfrank.rowsPerBucket": 400,
    "spark.shelfrank.linksPerTile": 5000,
    "spark.shelfrank.pairsPerBlock": 600,
    "spark.shelfrank.pairsPerPiece": 35,
    "spark.shelfrank.booksPerShard": 130,
    "spark.shelfrank.queriesPerTile": 40,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_files(spark: SparkSession) -> dict[Path, int]:
    """Map each of the local session's on-disk shuffle files to its size in bytes."""
    manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for local_dir in manager.localDirsString():
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action with shuffle cleanup disabled and return the size of its shuffle files."""
    files_before = shuffle_files(spark)
    with settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": False}
    ):
        action()
        return sum(
            size
            for file, size in shuffle_files(spark).items()
            if file not in files_before
        )


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_rows(
    data_dir: Path | str, name: str, rows: list[tuple], part: str | None = None
) -> None:
    """Write rows as a Parquet input table, or as the file `part` in the table's directory."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path = Path(table_path(str(data_dir), name))
    if part is not None:
        path = path / f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_model(
    data_dir: Path, users: np.ndarray, books: np.ndarray, user_bias: float = 0.0
) -> None:
    """Write the user and book factor tables, using the matrix row indices as ids."""
    for name, matrix, bias in (
        ("user_factors", users, user_bias),
        ("book_factors", books, 0.0),
    ):
        write_rows(
            data_dir,
            name,
            [(key, row, bias) for key, row in enumerate(matrix.tolist())],
        )


def run_sql(query: str, *data_dirs: Path | str) -> pa.Table:
    """Run a DuckDB query over the tables in `data_dirs`. Later directories take precedence."""
    with duckdb.connect() as connection:
        for data_dir in data_dirs:
            for name in SCHEMAS:
                path = Path(table_path(str(data_dir), name))
                if path.exists():
                    files = path / "*.parquet" if path.is_dir() else path
                    connection.execute(
                        f"CREATE OR REPLACE VIEW {name} AS FROM '{files}'"
                    )
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(x is not None, x) for x in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Float tolerance is 1e-9."""
    left = _to_sorted_table(actual)
    right = _to_sorted_table(expected)
    assert left.column_names == right.column_names
    assert left.num_rows == right.num_rows
    for name in left.column_names:
        actual_col, expected_col = left[name], right[name]
        if pa.types.is_list(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
