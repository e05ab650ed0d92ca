"""Predefined queries over the corpus operators. Each takes a session and the input table folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from propenso.llm import (
    mixing,
    near_duplicates,
    packing,
    pii,
    quality,
    search,
    shards,
    substrings,
    toxicity,
)
from propenso.llm.frames import staged
from propenso.sources.scratch import new_scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the third of documents held out for toxicity evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on `docs`, excluding the held-out labels."""
    return toxicity.train_toxicity(
        docs, read_table(spark, folder, "labels").filter(~held_out())
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, cues and held-out flag."""
    docs = read_table(spark, folder, "documents")
    scored = toxicity.score_toxicity(docs, train_toxicity_model(spark, docs, folder))
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "cues",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication retains it."""
    return near_duplicates.find_near_duplicates(read_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"))
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics, quality probability and filter decision."""
    docs = read_table(spark, folder, "documents")
    model = quality.train_quality(docs, read_table(spark, folder, "labels"))
    return quality.score_quality(docs, model)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a span digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return pii.detect_pii(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents, write them as shuffled binary shards, and return the shard index."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"))
    return shards.write_shards(pieces, new_scratch_path(spark), key="epoch-0")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 inner products for every 20th vector, after quantizing to steps of 1/64."""
    quantized = "transform(embedding, x -> if(abs(x) < double('inf'), floor(64 * double(x)), NULL))"
    vectors = read_table(spark, folder, "embeddings").selectExpr(
        "vec_id", f"{quantized} AS embedding"
    )
    index = search.build_index(vectors)
    matches = search.top_inner_products(index, vectors.filter("vec_id % 20 = 0"), 20)
    return matches.withColumn("score", col("score").try_cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a cleaned-text digest."""
    cleaned = substrings.remove_repeated_passages(
        read_table(spark, folder, "documents")
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a stream position, weighting sources by the square root of size."""
    docs = read_table(spark, folder, "documents")
    sizes = staged(
        docs.select("doc_id", "source", length("text").cast("long").alias("n_chars"))
    )
    scheduled = mixing.schedule_sources(
        sizes, mixing.compute_temperature_weights(sizes)
    )
    return scheduled.select("document.*", *scheduled.columns[1:])
