"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock for timestamp display, no web
# UI, adaptive execution (coalescing, skew-join splitting) and the RocksDB
# state store, which transformWithState requires.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str = "local[*]", app: str = "tidemark", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts and stream checkpoints live there, never in a folder local
    to one machine. The setting belongs to the cluster and is only read
    here; a local-mode session that names none (a test or a laptop run)
    gets a fresh temporary folder instead.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set for this session")
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        root = sc.getCheckpointDir()
    root = root.rstrip("/")
    return root[len("file:"):] if root.startswith("file:") else root


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once into the checkpoint folder and return a frame that
    reads it back, cutting the lineage. Used before steps that scan their
    input more than once (a plan-time count, then the job itself), so costly
    upstream stages are not recomputed, and a lost executor re-reads files
    instead of replaying the stages."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
