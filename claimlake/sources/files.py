"""File and database sources and sinks.

* ``read_nested_json``  whole-file or line-delimited JSON under a declared schema
* ``write_csv``         a table as CSV part files with a header
* ``export_named_csv``  a table as exactly one CSV file under a stable name
* ``write_jdbc``        append (or replace) rows in a relational table
* ``cache_table`` / ``checkpoint_table`` / ``saved_table``  reuse a layer across many readers
"""

from __future__ import annotations

import shutil
import uuid
from itertools import accumulate
from urllib.parse import urlsplit

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from claimlake.schema import SALE_RECORD
from claimlake.workdir import new_work_dir, shared_root


def read_nested_json(
    spark: SparkSession,
    path: str,
    schema=SALE_RECORD,
    multiline: bool = True,
    **options,
) -> DataFrame:
    """Reads JSON under a declared schema; inference is never used.

    The default permissive mode turns a value that does not fit its field
    into NULL and keeps the sibling fields.  ``multiline=False`` reads JSON
    Lines, which splits across tasks; whole-file JSON is one task per file.
    """
    reader = spark.read.schema(schema).option("multiLine", multiline)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.json(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", header: bool = True, **options) -> None:
    """Writes CSV part files with a header, one per partition, in parallel.

    An existing ``path`` is an error unless the caller asks for
    ``mode="overwrite"`` to replace earlier output.
    """
    writer = df.write.mode(mode).option("header", header)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.csv(path)


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, p.getFileSystem(conf), p


def _replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Moves ``src`` onto ``dst``, replacing an earlier ``dst`` in one step."""
    jvm, conf, fs, src_p = _jvm_fs(spark, src)
    dst_p = jvm.org.apache.hadoop.fs.Path(dst)
    if fs.getScheme() == "file":
        # On the local file system, rename the bare file through the raw file
        # system so no checksum side files follow it; a local rename replaces
        # the target atomically.
        filtered = jvm.java.lang.Class.forName("org.apache.hadoop.fs.FilterFileSystem")
        raw = fs
        while filtered.isInstance(raw):
            raw = raw.getRawFileSystem()
        if not raw.rename(src_p, dst_p):
            raise OSError(f"could not move {src} to {dst}")
        return
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst_p.toUri(), conf)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(src_p, dst_p, opts)


def replace_folder(spark: SparkSession, src: str, dst: str) -> None:
    """Puts the complete folder ``src`` in the place of ``dst``, on the same file system.

    What stood at ``dst`` is kept beside it as ``<dst>-replaced-<unique name>``.
    A run that stops between the two renames leaves no ``dst``, but both folders.
    """
    jvm, _conf, fs, dst_p = _jvm_fs(spark, dst)
    moves = [(src, dst)]
    if fs.exists(dst_p):
        moves.insert(0, (dst, f"{dst}-replaced-{uuid.uuid4().hex[:12]}"))
    for a, b in moves:
        if not fs.rename(*(jvm.org.apache.hadoop.fs.Path(p) for p in (a, b))):
            raise OSError(f"could not move {a} to {b}")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as Parquet to ``path``, in place of the version before, and reads it back.

    The new version is written whole beside ``path`` before it takes that
    place, so a run that stops while writing leaves the earlier one as it was.
    """
    version = f"{path}-version-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(version)
    replace_folder(df.sparkSession, version, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_named_csv(
    df: DataFrame,
    folder: str,
    name: str,
    **options,
) -> str:
    """Delivers ``df`` as exactly one CSV file ``<folder>/<name>`` with a header.

    The file is written completely into a private staging folder inside
    ``folder``, hence on the same file system, and then moved over the earlier
    delivery, so readers never see a half-written file and a stopped run leaves
    the previous delivery in place.  No marker or checksum file is left beside
    the delivered file.

    In a folder that all executors mount, each task writes its rows as a part
    and then copies it to its place in the file.  Other file systems cannot
    write a file in several places, so there a single task writes all rows.
    """
    spark = df.sparkSession
    # Spark's readers pass over names that begin with an underscore.
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    _jvm, _conf, fs, staging_p = _jvm_fs(spark, staging)
    try:
        if fs.getScheme() == "file":
            write_csv(df, f"{staging}/rows", header=False, **options)
            write_csv(df.limit(0), f"{staging}/whole", **options)
            [(whole, size)] = _csv_parts(spark, f"{staging}/whole")
            _append_parts(spark, whole, size, _csv_parts(spark, f"{staging}/rows"))
        else:
            write_csv(df.repartition(1), f"{staging}/whole", **options)
            [(whole, _)] = _csv_parts(spark, f"{staging}/whole")
        target = f"{folder.rstrip('/')}/{name}"
        _replace_file(spark, whole, target)
    finally:
        # The staging folder was created by this call only.
        if fs.exists(staging_p):
            fs.delete(staging_p, True)
    return target


def _csv_parts(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Path and bytes of each part file that ``write_csv`` left in ``folder``, in order."""
    _jvm, _conf, fs, path = _jvm_fs(spark, folder)
    found = [(s.getPath(), s.getLen()) for s in fs.listStatus(path)]
    return sorted((p.toString(), n) for p, n in found if p.getName().startswith("part-") and p.getName().endswith(".csv"))


def _append_parts(spark: SparkSession, whole: str, size: int, parts: list[tuple[str, int]]) -> None:
    """Copies the parts behind the ``size`` bytes of the file ``whole``, each by a task of its own."""
    ends = list(accumulate((n for _, n in parts), initial=size))
    local = [urlsplit(path).path for path in (whole, *(p for p, _ in parts))]
    places = [place for place, (_, n) in zip(zip(local[1:], ends), parts) if n]

    def copy(place: tuple[str, int]) -> None:
        part, start = place
        with open(part, "rb") as source, open(local[0], "r+b") as target:
            target.seek(start)
            shutil.copyfileobj(source, target, 1 << 20)

    if places:
        spark.sparkContext.parallelize(places, len(places)).foreach(copy)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    mode: str = "append",
    num_partitions: int | None = None,
    batch_size: int = 10_000,
) -> None:
    """Writes rows to a relational table, creating it when absent.

    ``append`` adds a full copy per run; ``overwrite`` replaces the table
    (with ``truncate`` so the table definition is kept).  Connection settings
    are supplied by the caller; none are embedded.  ``num_partitions`` caps the
    number of concurrent connections.
    """
    writer = df.write.mode(mode).option("batchsize", batch_size)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    writer.jdbc(url, table, mode=mode, properties=dict(properties or {}))


def cache_table(df: DataFrame) -> DataFrame:
    """Keeps a layer for several readers; spills to disk instead of failing."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Saves a layer eagerly to the shared checkpoint folder and cuts its lineage.

    A reliable checkpoint survives the loss of executors, unlike a cache.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved_table(df: DataFrame, label: str) -> DataFrame:
    """Saves a layer as compressed Parquet in the shared folder and reads it from there.

    Like a checkpoint it survives the loss of executors.  It takes less room
    when rows hold text, and later steps read only the columns that they use.
    The folder stays until the shared folder is cleared.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
