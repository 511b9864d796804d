"""Session and shared-storage helpers."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "quarry",
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh scratch folder; a cluster
    session without a shared folder is a configuration error, because
    executor-local folders do not survive executor loss.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    scratch = tempfile.mkdtemp(prefix="quarry-ckpt-")
    sc.setCheckpointDir(scratch)
    spark.conf.set("spark.checkpoint.dir", scratch)
    return sc.getCheckpointDir().rstrip("/")


def output_path(spark: SparkSession, job: str, name: str, data_dir: str | None = None,
                growing: bool = False) -> str:
    """A folder under the shared folder for one job's written tables, per input.

    The path is the same in every session, so a job that stopped goes on from its
    own tables.  Changed input gives a new path, so nothing old is used again;
    for streams, whose input keeps growing, only the input's place counts.
    """
    tag = input_tag(spark, data_dir, growing) if data_dir else "any"
    return f"{shared_dir(spark)}/quarry-out/{job}/{tag}/{name}"


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table or model was written to ``path`` completely."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    model = spark._jvm.org.apache.hadoop.fs.Path(path, "metadata/_SUCCESS")
    files = marker.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(marker) or files.exists(model)


def input_tag(spark: SparkSession, data_dir: str, growing: bool = False) -> str:
    """Short tag of an input folder and, unless it is ``growing``, of its files' number, size and age."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    state = [files.makeQualified(folder).toString()]
    if not growing:
        held = files.getContentSummary(folder)
        state += [held.getFileCount(), held.getLength(), files.getFileStatus(folder).getModificationTime()]
    return hashlib.md5(repr(state).encode()).hexdigest()[:10]


def checkpoint(df, eager: bool = True):
    """Reliable checkpoint to the shared folder (never an executor-local one)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Later steps then read the same rows however often they run, also after an
    executor is lost, and read only the columns they need.  The table stays in
    the shared folder, as checkpoints do, for as long as results may read it.
    """
    return stored_for_now(df, name)[0]


def stored_for_now(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """Like :func:`stored`, with a function that deletes the new table again.

    Call it as soon as a later table holds all that is still needed.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/table-{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)

    def delete() -> None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), delete


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (grouped Pandas functions).

    Zips the package once per context into a fresh driver folder and adds it
    with ``addPyFile``; a cluster that installs the package on its executors
    gets the same module either way.
    """
    import zipfile

    import quarry

    sc = spark.sparkContext
    if getattr(sc, "_quarry_shipped", False):
        return
    pkg = os.path.dirname(os.path.abspath(quarry.__file__))
    root = os.path.dirname(pkg)
    target = os.path.join(tempfile.mkdtemp(prefix="quarry-pkg-"), "quarry.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    sc._quarry_shipped = True
