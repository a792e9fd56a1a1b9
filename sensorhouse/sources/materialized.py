"""Stored tables that are rebuilt only when their inputs or their code change.

Silver is read by many jobs. Rather than each job repeating the cleaning shuffle over
the whole raw table, the table is stored once with a fingerprint of what it was built
from: the input files (path, size, modification time) and the source of the code that
builds it. A job whose fingerprint matches reads the stored table; otherwise it
rebuilds it first.
"""

from __future__ import annotations

import hashlib
import inspect
import threading
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorhouse.sources.tables import read_table, table_exists

MARKER = "_fingerprint"
_locks: dict[str, threading.Lock] = {}
_locks_guard = threading.Lock()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def fingerprint(spark: SparkSession, inputs: Sequence[str], modules: Sequence[ModuleType]) -> str:
    """Digest of the input files' listing (path, size, modification time) and of the
    source of ``modules``. Only metadata is read."""
    h = hashlib.sha256()
    for path in inputs:
        fs, p, _jvm = _fs(spark, path)
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    for m in modules:
        h.update(inspect.getsource(m).encode())
    return h.hexdigest()


def read_marker(spark: SparkSession, table_path: str) -> str | None:
    fs, p, jvm = _fs(spark, f"{table_path.rstrip('/')}/{MARKER}")
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")).strip()
    finally:
        stream.close()


def write_marker(spark: SparkSession, table_path: str, digest: str) -> None:
    fs, p, _jvm = _fs(spark, f"{table_path.rstrip('/')}/{MARKER}")
    out = fs.create(p, True)
    try:
        out.write(bytearray(digest.encode()))
    finally:
        out.close()


def _lock(path: str) -> threading.Lock:
    with _locks_guard:
        return _locks.setdefault(path, threading.Lock())


def stored_or_built(
    spark: SparkSession,
    path: str,
    digest: str,
    build: Callable[[], None],
    schema: StructType,
    columns: Sequence[str],
) -> DataFrame:
    """The table at ``path`` if it was built from ``digest``; otherwise run ``build``
    (which must write the table), record the digest, and return the new table."""
    with _lock(path):
        if not (table_exists(spark, path) and read_marker(spark, path) == digest):
            build()
            write_marker(spark, path, digest)
    return read_table(spark, path, schema).select(*columns)
