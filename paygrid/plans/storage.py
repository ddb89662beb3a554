"""Where jobs keep their outputs and streaming state.

Jobs and streams write their tables below an output folder, with a stream's
progress inside its table, and cut long plans at intermediate tables.  Both
must be shared storage that every executor and a restarted driver can reach.
Intermediate tables go to the cluster's ``spark.checkpoint.dir``; outputs go to
``paygrid.output.dir`` if set, else next to them.  A session without that setting is refused,
unless driver and executors are one process on one machine: then a fresh
temporary folder is as shared as any, and a warning says that a later
session will not find it.

``keep`` cuts a plan at an intermediate table: it is written once to the
shared folder and read back, so a lost executor costs no earlier stage.
Jobs that write their results open ``temporary_tables``, which deletes the
intermediate tables of the block at its end.  All others are deleted when the
application ends, because a lazy result may be read until then.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
import warnings
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "paygrid.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Intermediate tables of the open blocks of ``temporary_tables``, the innermost last.
_open_blocks: ContextVar[tuple[list[str], ...]] = ContextVar("open_blocks", default=())


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (created only for a local session without one)."""
    sc = spark.sparkContext
    root = _conf(spark, CHECKPOINT_CONF) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[[^]]*\])?", sc.master):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="paygrid-checkpoints-")
    warnings.warn(f"{CHECKPOINT_CONF} is not set; state and outputs of this session go to {root}")
    sc.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """The folder below which jobs write their tables."""
    root = _conf(spark, OUTPUT_CONF)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/paygrid-output"


def tag(*parts: str) -> str:
    """A short stable name for a combination of inputs (such as a source folder)."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


def output_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    return f"{output_root(spark)}/{job}/{tag(*inputs)}"


def _on_storage(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it names it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def keep(df: DataFrame, result: bool = False) -> DataFrame:
    """``df``, written to the shared folder and read back.

    Later stages start from the written table.  Each call has a folder of its
    own under the checkpoint folder.  It is deleted at the end of the block of
    ``temporary_tables`` around the call, or else of the application.  The
    ``result`` of such a block outlives it and belongs to the next block outside.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/paygrid-kept/{uuid.uuid4().hex}"
    df.write.parquet(path)
    files, at = _on_storage(spark, path)
    files.deleteOnExit(at)
    owners = _open_blocks.get()[:-1] if result else _open_blocks.get()
    if owners:
        owners[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``keep`` writes inside the block when it ends, also after an error.

    Results must be written before the end, by ``keep(..., result=True)`` or elsewhere: a DataFrame that still reads an
    intermediate table fails afterwards.
    """
    tables: list[str] = []
    outer = _open_blocks.set((*_open_blocks.get(), tables))
    try:
        yield
    finally:
        _open_blocks.reset(outer)
        for path in tables:
            files, at = _on_storage(spark, path)
            files.delete(at, True)
            files.cancelDeleteOnExit(at)
