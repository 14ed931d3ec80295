"""Helpers for writing test tables, querying DuckDB, and comparing results."""

import inspect
import math
import uuid
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from matinee.cli import JOBS
from matinee.sources.tables import N_GENRES, SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
}


def _requires_only_data_dir(job):
    parameters = inspect.signature(job).parameters
    required = {
        name for name, param in parameters.items() if param.default is param.empty
    }
    return "data_dir" in parameters and required <= {"spark", "data_dir"}


DATA_DIR_JOBS = sorted(
    name for name, job in JOBS.items() if _requires_only_data_dir(job)
)


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_rows(spark, action):
    """Run an action and return the total shuffle records written across its stages."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def shuffled_bytes(spark, action):
    """Run an action and return the shuffle bytes written by each stage."""
    return [stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, action)]


def written_bytes(spark, action):
    """Run an action and return the sum of its shuffle write, disk spill and output bytes."""
    return sum(
        stage.shuffleWriteBytes() + stage.diskBytesSpilled() + stage.outputBytes()
        for stage in _run_and_get_stages(spark, action)
    )


def _run_and_get_stages(spark, action):
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "measured by a test")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Spark evicts skipped stages from the status store early, so their info may be missing.
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return [store.lastStageAttempt(stage_id) for stage_id in tracked_stage_ids]


def add_rows(data_dir, name, rows, n_files=1):
    """Append tuples to a table in the data directory as new Parquet files."""
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    for file_index in range(n_files):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows[file_index::n_files]], schema
        )
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, name):
    """Read a table as a list of dictionaries."""
    return pq.read_table(table_path(str(data_dir), name)).to_pylist()


def write_as_text(data_dir, name, output_dir):
    """Write a table as a delimited text file, ordered by line number, and return the path.

    The text format cannot represent nulls, so they are written as empty fields, or as "?" in
    the category column. Newlines within fields are removed.
    """
    delimiter = "|" if name in ("movies", "user_profiles") else "\t"
    lines = []
    for row in sorted(read_rows(data_dir, name), key=lambda row: row.pop("line_no", 0)):
        flags = (row.pop("genre_flags") or [0] * N_GENRES) if name == "movies" else []
        if row.get("category", "") is None:
            row["category"] = "?"
        fields = (
            "" if field is None else str(field) for field in [*row.values(), *flags]
        )
        lines.append(delimiter.join(fields).replace("\n", ""))
    path = Path(output_dir) / f"{name}.txt"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def get_reference_sql(job):
    """Return a job's reference SQL from its companion ``_sql`` module, or None if it has none."""
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


def query_duckdb(data_dir, sql):
    """Run a DuckDB query against the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(str(data_dir), name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def _is_close(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return type(left) is type(right) and left == right


def _sorted_rows(table):
    rows = [list(row.values()) for row in table.to_pylist()]

    def sort_key(row):
        exact = [value for value in row if not isinstance(value, (float, list))]
        return repr(exact), repr(
            [round(value, 6) for value in row if isinstance(value, float)]
        )

    return sorted(rows, key=sort_key)


def assert_same_rows(actual_df, expected):
    """Assert that a DataFrame and an Arrow table match in columns and rows, ignoring row order."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(left, right), f"{left} != {right}"


def as_vectors(rows, id_col):
    """Return a dictionary mapping each id to its feature vector."""
    return {row[id_col]: np.array(row["features"], float) for row in rows}
