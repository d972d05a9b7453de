"""Run one corpus operator from a Parquet table to a new folder. Nothing that exists is ever overwritten."""

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import (
    bpe,
    chat,
    decontamination,
    extraction,
    licenses,
    near_duplicates,
    quality,
    search,
    sharding,
)
from tallyhouse.llm.queries import MIN_QUALITY, NEIGHBOURS, SHARDS
from tallyhouse.llm.warc import archive_pages
from tallyhouse.session import start_session
from tallyhouse.storage.scratch import materialize


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that ``arguments`` name."""
    options = vars(_parser().parse_args(arguments))
    command = options.pop("command")
    source = options.pop("source")
    command(start_session().read.parquet(source), **options)


def extract(pages: DataFrame, target: str) -> None:
    """Turn pages (page_id, url, html) into documents (doc_id, url, text) of their main text."""
    extraction.extract_main_text(pages).withColumnRenamed(
        "page_id", "doc_id"
    ).write.parquet(target)


def archive(pages: DataFrame, target: str, captured_at: datetime) -> None:
    """Write pages as WARC files, with revisit records for repeated payloads."""
    archive_pages(pages, target, captured_at)


def screen(documents: DataFrame, target: str, labels: str, min_score: float) -> None:
    """Learn quality from labels (doc_id, quality), and keep the documents that score high enough."""
    examples = documents.sparkSession.read.parquet(labels).select(
        "doc_id", F.col("quality").alias("label")
    )
    quality.drop_low_quality(
        documents, quality.train(documents, examples), min_score
    ).write.parquet(target)


def deduplicate(documents: DataFrame, target: str) -> None:
    """Keep one document of each group of near duplicates."""
    near_duplicates.drop_near_duplicates(documents).write.parquet(target)


def decontaminate(documents: DataFrame, target: str, benchmark: str) -> None:
    """Keep the documents that hold no copy of a benchmark item (item_id, text)."""
    decontamination.drop_leaks(
        documents, documents.sparkSession.read.parquet(benchmark)
    ).write.parquet(target)


def notices(documents: DataFrame, target: str) -> None:
    """List every licence notice with its document, label, place and score."""
    licenses.scan_licenses(documents).select(
        "doc_id", F.inline("matches")
    ).write.parquet(target)


def shard(documents: DataFrame, target: str, shards: int) -> None:
    """Write documents into one folder per shard, equally many in each, with equal texts together where they fit."""
    digests = materialize(
        documents.select("doc_id", F.unhex(F.md5("text")).alias("digest"))
    )
    placed = sharding.assign_shards(
        documents, sharding.link_duplicates(digests, "digest"), shards
    )
    placed.sortWithinPartitions("shard", "slot").write.parquet(
        target, partitionBy="shard"
    )


def encode(documents: DataFrame, target: str, ranks: str) -> None:
    """Give every document its byte-level BPE token ids."""
    bpe.encode(documents, bpe.Vocabulary.read(ranks)).write.parquet(target)


def nearest(vectors: DataFrame, target: str, queries: str, top: int) -> None:
    """Find each query's highest inner products; both tables have vec_id and vector, an array of integers."""
    search.search(
        search.build_index(vectors), vectors.sparkSession.read.parquet(queries), top
    ).write.parquet(target)


def render(turns: DataFrame, target: str, generation_prompt: bool) -> None:
    """Format conversations (conv_id, turn, role, text) as training text with the spans under the loss."""
    chat.format_conversations(
        turns, add_generation_prompt=generation_prompt
    ).write.parquet(target)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=f"python -m {__package__}", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[..., None]) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.add_argument("source", help="Parquet file or folder to read")
        options.add_argument(
            "target", help="new folder to write, as an absolute path or a URL"
        )
        options.set_defaults(command=command)
        return options

    add(extract)
    add(archive).add_argument(
        "--captured-at",
        required=True,
        type=datetime.fromisoformat,
        help="crawl time in UTC",
    )
    screening = add(screen)
    screening.add_argument("--labels", required=True, help="Parquet table of labels")
    screening.add_argument("--min-score", type=float, default=MIN_QUALITY)
    add(deduplicate)
    add(decontaminate).add_argument(
        "--benchmark", required=True, help="Parquet table of benchmark items"
    )
    add(notices)
    add(shard).add_argument("--shards", type=int, default=SHARDS)
    add(encode).add_argument(
        "--ranks", required=True, help="rank file on the machine that starts the job"
    )
    searching = add(nearest)
    searching.add_argument(
        "--queries", required=True, help="Parquet table of query vectors"
    )
    searching.add_argument("--top", type=int, default=NEIGHBOURS)
    add(render).add_argument(
        "--generation-prompt",
        action="store_true",
        help="end with an open assistant turn",
    )
    return parser
