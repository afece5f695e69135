"""Score newly carved files as they arrive, once per distinct content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threatloom.functions.bytes import byte_histogram, histogram_entropy
from threatloom.operators import classifier as cl
from threatloom.operators import files as fo
from threatloom.operators import scores as sc
from threatloom.operators.common import stored_step
from threatloom.sources import sinks


def start_file_scoring(files: DataFrame, clf: cl.FileClassifier, known_hashes: DataFrame, out: str,
                       scores_table: str, checkpoint: str, run_ts: float,
                       available_now: bool = True) -> StreamingQuery:
    """Score each content not yet scored, per micro-batch, exactly once.

    ``known_hashes`` (column ``sha256``) lists hashes scored before the
    stream began.  Those it has scored itself are kept in the state store, which
    lets the first file of each hash pass, so no micro-batch reads earlier output.
    Histograms are counted where files are read: small rows, not contents, are
    dealt out by hash.

    Each micro-batch writes its rows as a version of ``out`` tagged with its
    id, so a replayed one finds its own; then it upserts them into the scores
    table, which batch runs write too.  The stream's output is every finished
    version of ``out``.
    """
    names = [f"feat_{i:04d}" for i in range(fo.VECTOR_WIDTH)]
    cl.check_compatible(clf, names)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tag = f"filescore{batch_id}"
        part = sinks.tagged_version(spark, out, tag)
        if part is None:
            feats = stored_step(batch.withColumn("entropy", histogram_entropy(F.col("histogram"))), "new-files")
            vectors = feats.select("sha256", fo.static_vector(F.col("size"), F.col("entropy"), F.col("histogram"))
                                   .alias("features"))
            part = sinks.write_snapshot(cl.score_files(clf, vectors, feats, run_ts), out, tag)
        sc.upsert_scores(spark, spark.read.parquet(part).select("sha256", *sc.SCORE_FIELDS, "timestamp"), scores_table, whole_rows=True)

    new = (fo.file_identity(files).select("sha256", "size", "content")
           .join(known_hashes.select("sha256").distinct(), "sha256", "left_anti")
           .select("sha256", "size", byte_histogram(F.col("content")).alias("histogram")).dropDuplicates(["sha256"]))
    w = new.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()
