"""Defaults shared by the jobs, and helpers for the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Author selection: the k most prolific authors whose review counts lie in
# the band [lo, hi], both ends included.
TOP_K = 100
BAND_LO = 200
BAND_HI = 10000

# Whole-corpus (ratio) TF-IDF: a feature is selected when some review's
# weight exceeds the threshold by more than the tolerance.
FEATURE_THRESHOLD = 15.0
FEATURE_TOLERANCE = 1e-5

# Vocabulary TF-IDF: number of most frequent terms kept.
MAX_FEATURES = 100

# Train/test split: seed and the cut-off on the first four hex digits of
# md5('<seed>:<id>'); 'b333' / 'ffff' is close to 0.7.
SPLIT_SEED = 42
SPLIT_CUTOFF = "b333"

# Extreme-polarity fold tolerance: a sentence replaces the running value only
# when its magnitude is larger by more than this.
POLARITY_TOLERANCE = 1e-5

# Largest lookup table (lexicon words, stop words, selected features) that
# is turned into a plan literal; larger tables are joined instead.
LITERAL_LOOKUP_LIMIT = 50_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage outputs write below it, never into a
    machine-local temporary folder.  The setting must be present.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path is None:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path is None:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/quill-runs/{name}-{uuid.uuid4().hex[:12]}"
