"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but
the last preserve their input columns, regardless of name. Empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT [--work FOLDER]
"""

import argparse
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, when

from propenso.llm import mixing, near_duplicates, packing, pii, toxicity
from propenso.llm.frames import LOW_MEMORY_WRITE_CONF
from propenso.llm.progress import open_job_folder, run_once
from propenso.llm.queries import read_table, train_toxicity_model
from propenso.runtime import build_session, configured
from propenso.sources.files import escape_glob
from propenso.sources.scratch import new_scratch_path

_INPUT_TABLES = ("documents", "labels")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null or empty text and duplicate rows are preserved."""
    score = toxicity.toxicity_column(train_toxicity_model(spark, docs, sf_dir))["score"]
    return docs.filter(score < toxicity.THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest `doc_id`.

    Documents with no words or a null `doc_id` cannot be matched as duplicates, so they are kept.
    """
    retained_ids = (
        near_duplicates.find_near_duplicates(docs).filter("kept").select("doc_id")
    )
    deduplicated_df = docs.join(retained_ids, "doc_id", "semi").dropDuplicates(
        ["doc_id"]
    )
    return docs.filter("doc_id IS NULL").unionByName(deduplicated_df)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. Preserves all rows and null text."""
    masked_text = when(col("text").isNotNull(), pii.pii_column()["text"])
    return docs.withColumn("text", masked_text).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources weighted by the square root of their size, each capped at a budget share.

    The budget is the total corpus size. Only documents that start beyond their source's share are
    dropped. A source exhausted before its cap is kept in full, and the others continue without
    gaps. Documents with a null source are treated as a single source.
    """
    budget = (
        docs.agg(F.sum(greatest(col("n_chars").cast("long"), lit(1)))).first()[0] or 0
    )
    scheduled_df = mixing.schedule_sources(
        docs, mixing.compute_temperature_weights(docs)
    )
    within_budget_df = scheduled_df.filter(col("start") < col("share") * budget)
    return within_budget_df.orderBy("slot", "start").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every document. Return the chunks with their IDs and positions."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each stage's output.

    Checkpoints are written to `work` (a new scratch directory by default), where `<stage>.json`
    records each output directory and row count. Rerunning with the same `work` resumes after the
    last completed stage, and fails if the input files or the list of stages have changed.
    """
    fingerprints = {
        name: _fingerprint(read_table(spark, sf_dir, name)) for name in _INPUT_TABLES
    }
    plan = {"inputs": fingerprints, "stages": [name for name, _ in STAGES]}
    job_folder = open_job_folder(
        spark, work or new_scratch_path(spark), plan, "inputs or stages"
    )

    def run_stage(name: str, stage: Callable, docs: DataFrame) -> dict:
        result_df = stage(spark, docs, sf_dir)
        attempt_dir = f"{name}-{uuid.uuid4().hex}"
        with configured(spark, LOW_MEMORY_WRITE_CONF):
            result_df.write.parquet(job_folder.locate(attempt_dir))
        return {"folder": attempt_dir, "rows": read_checkpoint(attempt_dir).count()}

    def read_checkpoint(attempt_dir: str) -> DataFrame:
        return spark.read.parquet(escape_glob(job_folder.locate(attempt_dir)))

    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = read_checkpoint(
            run_once(job_folder, f"{name}.json", run_stage, name, stage, docs)["folder"]
        )
    return docs


def _fingerprint(table: DataFrame) -> int | None:
    """Hash a table's file paths, sizes and modification times without reading any data columns."""
    file_hashes = table.selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS id"
    )
    return file_hashes.distinct().selectExpr("bit_xor(id)").first()[0]


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, mix and pack a corpus for training."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    parser.add_argument(
        "--work", help="shared folder for the stages; name it again to resume"
    )
    options = parser.parse_args()
    pieces = run(build_session("corpus-pipeline"), options.tables, options.work)
    pieces.write.parquet(options.output)
