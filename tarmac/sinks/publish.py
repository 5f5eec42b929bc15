"""Publishing tables so that reruns never double rows and readers never see half a write.

A published table lives under `<root>/<name>/`. Every publish writes a new,
complete version directory (`<root>/<name>/v=<version>/`), and only after
every table of the publish has been written does a single small pointer file
(`<root>/_current/<group>/<version>.json`) appear. Readers follow the newest
pointer. A pointer is written under a temporary name and renamed into place,
which is atomic on HDFS and on POSIX file systems, so a reader sees either
the old versions or the new ones. A failed write adds no pointer, so the
previous contents stay current. Nothing is deleted: old versions remain for
audit and roll-back until an operator expires them. Several tables published together (the two lookups, or the four
marts) switch together or not at all.

All file-system access goes through Hadoop's `FileSystem`, so roots may be
local paths, HDFS or object stores configured for the cluster.
"""

from __future__ import annotations

import functools
import json
import time
import urllib.parse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def workspace(spark: SparkSession) -> str:
    """The shared folder for tables this library writes on its own behalf.

    The cluster's `spark.checkpoint.dir` when set, else a folder under the SQL
    warehouse directory.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if not conf:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that every machine of the cluster can read")
        conf = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tarmac"
    return conf.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run under the workspace (never reused)."""
    return f"{workspace(spark)}/{purpose}/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _write_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a new file with `text`; it becomes visible whole or not at all."""
    fs, target = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        raise OSError(f"could not move the pointer into place at {path}")


def new_version() -> str:
    """A version name that sorts by creation time, from one reading of the clock in UTC."""
    seconds, rest = divmod(time.time_ns(), 1_000_000_000)
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(seconds))}{rest:09d}-{uuid.uuid4().hex[:8]}"


def current_versions(spark: SparkSession, root: str, group: str) -> dict[str, str]:
    """name -> version directory of the group's newest publish (empty when none)."""
    fs, d = _fs(spark, f"{root}/_current/{group}")
    if not fs.exists(d):
        return {}
    names = sorted(
        st.getPath().getName() for st in fs.listStatus(d) if st.getPath().getName().endswith(".json")
    )
    if not names:
        return {}
    return json.loads(read_text(spark, f"{root}/_current/{group}/{names[-1]}"))["tables"]


def publish(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    group: str | None = None,
    audit_column: str | None = None,
    check=None,
) -> dict[str, str]:
    """Write every table as a new version, optionally run `check`, then switch the pointer.

    `check(written)` receives the written tables read back (name -> DataFrame)
    and raises to abort: the pointer then keeps the previous versions.

    A name of the form `table/batch` (see `part_name`) replaces only that
    batch's rows of the table; a plain name replaces the table with all parts.
    Returns name -> the new version directory.
    """
    group = group or "_".join(sorted(tables))
    version = new_version()
    written = {}
    for name, df in tables.items():
        out = df.withColumn(audit_column, F.current_timestamp()) if audit_column else df
        path = f"{root}/{name}/v={version}"
        out.write.parquet(path)
        written[name] = path
    if check is not None:
        check({name: spark.read.parquet(path) for name, path in written.items()})
    previous = current_versions(spark, root, group)
    kept = {name: path for name, path in previous.items() if name.partition("/")[0] not in written}
    merged = {**kept, **written}
    _write_atomically(
        spark,
        f"{root}/_current/{group}/{version}.json",
        json.dumps({"version": version, "tables": merged}, sort_keys=True),
    )
    return written


def read_published(spark: SparkSession, root: str, group: str, name: str) -> DataFrame:
    """The current rows of a published table: its whole version, with newer parts in place of their batches."""
    versions = current_versions(spark, root, group)
    parts = {part: path for part, path in versions.items() if part.startswith(f"{name}/")}
    tables = []
    if name in versions:
        whole = spark.read.parquet(versions[name])
        batches = [F.url_decode(F.lit(part.partition("/")[2].removeprefix("batch="))) for part in parts]
        tables.append(whole.where(~F.col("batch_id").isin(batches)) if batches else whole)
    if parts:
        tables.append(spark.read.parquet(*parts.values()))
    if not tables:
        raise KeyError(f"{name} has not been published under {root} ({group})")
    return functools.reduce(DataFrame.unionByName, tables)


def part_name(table: str, batch_id: str | None) -> str:
    """The name under which one batch's rows of a table are published; the table's own for no batch."""
    return table if batch_id is None else f"{table}/batch={urllib.parse.quote_plus(batch_id)}"


def register_views(spark: SparkSession, root: str, group: str) -> list[str]:
    """Register every current table of a group as a temporary view for ad-hoc SQL."""
    names = []
    for name in {part.partition("/")[0] for part in current_versions(spark, root, group)}:
        read_published(spark, root, group, name).createOrReplaceTempView(name)
        names.append(name)
    return sorted(names)
