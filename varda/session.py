"""Session helpers: building a local session and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app: str = "varda", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for snapshots, checkpoints and saved models.

    It is the cluster's ``spark.checkpoint.dir``.  When the session has none (a local
    session in tests or on a laptop) a fresh folder is created and registered; on a
    cluster the setting is required, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        current = tempfile.mkdtemp(prefix="varda-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir()
    if current.startswith("file:"):
        current = current[len("file:"):]
    return current


def new_output_path(spark: SparkSession, kind: str) -> str:
    """A path, not yet existing, for one written table of this run."""
    base = work_dir(spark)
    return os.path.join(base, "tables", f"{kind}-{uuid.uuid4().hex[:12]}")


def write_and_reload(df: DataFrame, spark: SparkSession, kind: str) -> DataFrame:
    """Write ``df`` as Parquet in the work folder and read it back, cutting lineage."""
    path = new_output_path(spark, kind)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives the loss of an executor)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Jobs that run Python on executors (grouped pandas functions, Arrow UDFs) pickle
    functions by reference, so executors must import the package.  The package is
    zipped in memory, written into the shared work folder through the cluster's file
    system and added with ``addPyFile``, so every executor fetches the same copy.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = os.path.join(work_dir(spark), "code", f"varda-{uuid.uuid4().hex[:12]}.zip")
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, False)
    try:
        out.write(buf.getvalue())
    finally:
        out.close()
    sc.addPyFile(str(fs.makeQualified(path).toString()))
    _SHIPPED.add(key)
