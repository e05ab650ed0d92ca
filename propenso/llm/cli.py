"""Run a corpus operator as a job that reads Parquet and writes its output to a new directory."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from propenso.llm import (
    licenses,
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
from propenso.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified by the arguments. Existing output is never overwritten."""
    options = _build_parser().parse_args(argv)
    spark = build_session(f"corpus-{options.name}")
    result = options.job(spark.read.parquet(options.input), options)
    if result is not None:
        result.write.parquet(options.output)


def _run_toxicity(docs: DataFrame, options: Namespace) -> DataFrame:
    """Train a toxicity classifier on the labels and score every document."""
    labels = docs.sparkSession.read.parquet(options.labels)
    return toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))


def _run_quality(docs: DataFrame, options: Namespace) -> DataFrame:
    """Train a quality classifier on the labels and score every document."""
    labels = docs.sparkSession.read.parquet(options.labels)
    return quality.score_quality(
        docs, quality.train_quality(docs, labels), options.keep_from
    )


def _run_near_duplicates(docs: DataFrame, options: Namespace) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    similarity = near_duplicates.Similarity.reaching(options.threshold, options.width)
    return near_duplicates.find_near_duplicates(docs, similarity)


def _run_passage_dedup(docs: DataFrame, options: Namespace) -> DataFrame:
    """Remove passages that also appear in a document with a lower ID."""
    return substrings.remove_repeated_passages(docs, options.min_words)


def _run_pii_masking(docs: DataFrame, _: Namespace) -> DataFrame:
    """Mask PII and report the matched spans."""
    return pii.detect_pii(docs)


def _run_license_scan(files: DataFrame, options: Namespace) -> DataFrame:
    """Detect each file's license, either declared or inherited from a parent directory."""
    return licenses.scan_licenses(files, options.threshold)


def _run_mixing(docs: DataFrame, options: Namespace) -> DataFrame:
    """Interleave sources until their mixing weights can no longer be satisfied."""
    weights = dict(options.weight or ()) or mixing.compute_temperature_weights(
        docs, options.temperature
    )
    scheduled_df = mixing.schedule_sources(docs, weights, seed=options.seed)
    return scheduled_df.filter("in_mix").orderBy("slot", "start").select("document.*")


def _run_packing(docs: DataFrame, options: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.pack_documents(
        docs, options.tokenizer, options.capacity, options.end_id
    )


def _run_sharding(pieces: DataFrame, options: Namespace) -> None:
    """Write packed chunks as binary shards in training order, or resume an interrupted run."""
    layout = shards.ShardLayout(options.capacity, options.token_bytes, options.pad_id)
    shards.write_shards(pieces, options.output, options.key, layout)


def _run_search(vectors: DataFrame, options: Namespace) -> DataFrame:
    """Find the embeddings with the highest inner products for each query."""
    queries = vectors.sparkSession.read.parquet(options.queries)
    return search.top_inner_products(search.build_index(vectors), queries, options.k)


def _parse_source_weight(argument: str) -> tuple[str, int]:
    source, weight = argument.rsplit("=", 1)
    return source, int(weight)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("python -m propenso.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)

    def add_command(name: str, job: Callable) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input", help="Parquet file or folder")
        subparser.add_argument("output", help="new folder")
        return subparser

    subparser = add_command("toxicity", _run_toxicity)
    subparser.add_argument(
        "--labels", required=True, help="Parquet with doc_id and toxic"
    )

    subparser = add_command("quality", _run_quality)
    subparser.add_argument(
        "--labels", required=True, help="Parquet with doc_id and quality"
    )
    subparser.add_argument(
        "--keep-from", type=float, default=0.5, help="lowest probability to keep"
    )

    subparser = add_command("near-duplicates", _run_near_duplicates)
    subparser.add_argument(
        "--threshold", type=float, default=0.8, help="lowest similarity of a link"
    )
    subparser.add_argument("--width", type=int, default=5, help="words in a shingle")

    subparser = add_command("repeated-passages", _run_passage_dedup)
    subparser.add_argument(
        "--min-words", type=int, default=13, help="shortest passage to remove"
    )

    add_command("personal-data", _run_pii_masking)

    subparser = add_command("licenses", _run_license_scan)
    subparser.add_argument(
        "--threshold", type=float, default=0.6, help="lowest cosine of a match"
    )

    subparser = add_command("mix", _run_mixing)
    subparser.add_argument(
        "--seed", type=int, default=0, help="chooses the order within each source"
    )
    weight_group = subparser.add_mutually_exclusive_group()
    weight_group.add_argument(
        "--weight", type=_parse_source_weight, action="append", metavar="SOURCE=N"
    )
    weight_group.add_argument(
        "--temperature", type=float, default=2.0, help="1 keeps natural shares"
    )

    subparser = add_command("pack", _run_packing)
    subparser.add_argument(
        "--tokenizer", help="by default the byte-level file in TOKENIZER_DIR"
    )
    subparser.add_argument(
        "--capacity", type=int, default=2048, help="tokens in a sequence"
    )
    subparser.add_argument(
        "--end-id", type=int, default=1, help="the id that closes a document"
    )

    subparser = add_command("shards", _run_sharding)
    subparser.add_argument(
        "--key", required=True, help="chooses the order, such as epoch-0"
    )
    subparser.add_argument(
        "--capacity", type=int, default=2048, help="tokens in a sequence"
    )
    subparser.add_argument("--token-bytes", type=int, choices=(2, 4), default=2)
    subparser.add_argument("--pad-id", type=int, default=0)

    subparser = add_command("search", _run_search)
    subparser.add_argument(
        "--queries", required=True, help="Parquet with vec_id and embedding"
    )
    subparser.add_argument("-k", type=int, default=20, help="results per query")
    return parser
