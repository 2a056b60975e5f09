"""Tables that stay at one path and are updated there.

A table is cut into parts (months, blocks of ids), and an update writes only the parts that its
rows touch. Nothing is changed in place:

    {path}/data/000007-5f0c.../part=2024-03/    the parts that version 7 wrote
    {path}/versions/000007.json                 where every part of version 7 lies; written last

Readers follow the latest list, so they see an update whole or not at all, and a run that fails
leaves the table as it was. Of two updates at once the second fails when it writes its list. Earlier
versions stay readable; nothing is deleted here.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE = "all"


def _files(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(spark: SparkSession, path: str) -> list[str]:
    _, where, fs = _files(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(where)) if fs.exists(where) else []


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small JSON file; fails if one stands there already."""
    _, where, fs = _files(spark, path)
    out = fs.create(where, False)
    try:
        out.write(bytearray(json.dumps(note).encode()))
    finally:
        out.close()


def read_note(spark: SparkSession, path: str) -> dict | None:
    """A JSON file's content; None if a crash cut it short."""
    jvm, where, fs = _files(spark, path)
    source = fs.open(where)
    try:
        return json.loads(bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(source)))
    except ValueError:
        return None
    finally:
        source.close()


def commit(spark: SparkSession, path: str, note: dict) -> int:
    """Make ``note`` the latest version at ``path``; returns its number."""
    taken = _names(spark, f"{path}/versions")
    number = int(taken[-1].partition(".")[0]) + 1 if taken else 1
    write_note(spark, f"{path}/versions/{number:06d}.json", note)
    return number


def latest(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, dict] | tuple[None, None]:
    """(number, note) of the latest whole version at ``path``, or of ``version``; (None, None) if there is none."""
    for name in reversed(_names(spark, f"{path}/versions")):
        number = int(name.partition(".")[0])
        if version in (None, number) and (note := read_note(spark, f"{path}/versions/{name}")) is not None:
            return number, note
    return None, None


def _rows(spark: SparkSession, path: str, note: dict, only: set[str] | None = None) -> DataFrame:
    schema = T.StructType.fromJson(note["schema"])
    parts = [f"{path}/data/{run}/part={part}" for part, run in note["parts"].items() if only is None or part in only]
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def read(spark: SparkSession, path: str, version: int | None = None) -> DataFrame | None:
    """The table at ``path`` in its latest or the given version; None if it was never written."""
    _, note = latest(spark, path, version)
    return None if note is None else _rows(spark, path, note)


def _write(spark: SparkSession, path: str, rows: DataFrame, part: Column, kept: dict[str, str], note: dict) -> int:
    run = uuid.uuid4().hex
    # Rebalancing gives each part few files and splits parts that are too large for one task.
    rows.withColumn("part", part).hint("rebalance", "part").write.partitionBy("part").parquet(f"{path}/data/{run}")
    written = [n.partition("=")[2] for n in _names(spark, f"{path}/data/{run}") if n.startswith("part=")]
    return commit(spark, path, {**note, "schema": rows.schema.jsonValue(), "parts": kept | dict.fromkeys(written, run)})


def replace(spark: SparkSession, path: str, rows: DataFrame, **note) -> int:
    """Write ``rows`` as the whole table; returns the new version. ``note`` is kept with it, see :func:`latest`."""
    run = uuid.uuid4().hex
    # There is one part only, so rows need no sorting by part, and are dealt to tasks by all of their values.
    rows.hint("rebalance", *rows.columns).write.parquet(f"{path}/data/{run}/part={WHOLE}")
    return commit(spark, path, {**note, "schema": rows.schema.jsonValue(), "parts": {WHOLE: run}})


def upsert(spark: SparkSession, path: str, changes: DataFrame, part: Column, merge: Callable[[DataFrame], DataFrame]) -> int:
    """Merge ``changes`` into the table; returns the new version, or the present one if there are no changes.

    ``part`` names a row's part: text of letters, digits and ``-``, the same for all rows of one key. ``merge``
    reduces old and new rows together to one row per key; it sees all rows of the parts that the changes touch.
    """
    number, note = latest(spark, path)
    touched = {r[0] for r in changes.select(part).distinct().collect()}
    if note is not None and not touched:
        return number
    held = note["parts"] if note else {}
    rows = changes
    if held.keys() & touched:
        rows = _rows(spark, path, note, touched).unionByName(changes)
    return _write(spark, path, merge(rows), part, {p: run for p, run in held.items() if p not in touched}, {})
