"""Session helpers: a tuned SparkSession and a shared scratch folder.

Jobs that cut lineage or persist intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``.  On a local session without that
setting (tests, a laptop) a fresh folder is made under the system temp folder and
registered as the checkpoint folder, so the same code runs unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "cohortlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``.  Only a local session may fall back to a
    new private folder; on a cluster the setting must name shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "so jobs can persist intermediate tables")
        root = tempfile.mkdtemp(prefix="cohortlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder for one run."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept as Parquet in the shared
    checkpoint folder until the application ends.

    Loops use it to cut lineage: unlike after ``checkpoint``, the planner knows
    the size of the stored table, so estimates do not pile up from round to
    round.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    df.write.parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)


def path_join(base: str, *parts: str) -> str:
    """Join storage paths with '/', keeping URI schemes intact."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def local_path_exists(path: str) -> bool:
    """True when a plain local path exists (used only for local files)."""
    return os.path.exists(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the ``cohortlens`` package importable in Python workers.

    Jobs that run Pandas functions on executors need the package there.  On
    a cluster it is shipped with ``--py-files``; on a local session whose
    workers cannot see it, a zip of the package is added with ``addPyFile``
    once per SparkContext.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not _is_local(spark):
        return
    import cohortlens
    pkg_dir = os.path.dirname(os.path.abspath(cohortlens.__file__))
    parent = os.path.dirname(pkg_dir)
    on_path = [os.path.abspath(p) for p in
               os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if parent not in on_path:
        import zipfile
        out = os.path.join(tempfile.mkdtemp(prefix="cohortlens-pkg-"), "cohortlens.zip")
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(root, name)
                        zf.write(full, os.path.relpath(full, parent))
        sc.addPyFile(out)
    _SHIPPED.add(app)
