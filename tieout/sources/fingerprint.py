"""Content fingerprints and duplicate ranks of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.ranking import rank_within


def with_sha256(files: DataFrame) -> DataFrame:
    """Add the lower-case hex SHA-256 of the raw bytes as ``sha256``."""
    return files.withColumn("sha256", F.sha2(F.col("content"), 256))


def fingerprint_files(files: DataFrame) -> DataFrame:
    """SHA-256 of every file and its rank among copies with the same bytes.

    dup_rank 1 is the earliest copy for the tenant by received_at then path.
    """
    hashed = with_sha256(files).select("path", "tenant_id", "received_at", "sha256")
    ranked = rank_within(hashed, ["tenant_id", "sha256"], ["received_at", "path"], "dup_rank")
    return ranked.select("path", "tenant_id", "sha256", "dup_rank")
