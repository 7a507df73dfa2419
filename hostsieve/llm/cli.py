"""The corpus commands: `python -m hostsieve.llm COMMAND INPUT OUTPUT`, from one Parquet table to a new one."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve.llm import queries
from hostsieve.llm.documents import deduplicate_by_id, exclude_ids
from hostsieve.llm.exact_duplicates import drop_exact_duplicates
from hostsieve.llm.mixing import mix_sources
from hostsieve.llm.near_duplicates import Similarity, drop_near_duplicates
from hostsieve.llm.packing import (
    pack_pieces,
    build_packed_sequences,
    tokenize_into_pieces,
)
from hostsieve.llm.personal_data import find_personal_data, redact
from hostsieve.llm.quality_classifier import drop_low_quality, train_quality_classifier
from hostsieve.llm.quality_rules import filter_by_rules
from hostsieve.llm.repeated_passages import remove_passages, find_repeated_passages
from hostsieve.llm.seeds import Seeding
from hostsieve.llm.sharding import write_shards
from hostsieve.llm.token_ids import read_tokenizer_definition
from hostsieve.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from hostsieve.session import build_session

# A command returns the table to be written, unless it has written its own.
Command = Callable[[DataFrame, Namespace], DataFrame | None]

_LABELS_HELP = "Parquet table of doc_id and {}, which is 0 or 1"


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    result = options.run(spark.read.parquet(options.input), options)
    if result is not None:
        result.write.parquet(options.output)


def filter_rules(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep the documents that pass the standard quality rules."""
    return filter_by_rules(docs)


def filter_quality(docs: DataFrame, options: Namespace) -> DataFrame:
    """Learn from labelled documents what good text looks like, and keep the documents that do."""
    return drop_low_quality(
        docs,
        train_quality_classifier(docs, _read_labels(docs, options.labels, "quality")),
        options.threshold,
    )


def filter_toxic(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop documents with insults or threats; labels add the insults of other languages."""
    model = (
        train_toxicity(docs, _read_labels(docs, options.labels, "toxic"))
        if options.labels
        else ToxicityModel()
    )
    return exclude_ids(
        deduplicate_by_id(docs),
        score_toxicity(docs, model).filter(F.col("score") >= options.threshold),
    )


def redact_personal_data(docs: DataFrame, options: Namespace) -> DataFrame:
    """Replace e-mail addresses, IP addresses, card and phone numbers by marks."""
    return redact(docs, find_personal_data(docs))


def drop_copies(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one of each group of identical texts."""
    return drop_exact_duplicates(docs, options.keep)


def drop_near_copies(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one of each group of similar texts."""
    return drop_near_duplicates(docs, Similarity(options.percent))


def cut_passages(docs: DataFrame, options: Namespace) -> DataFrame:
    """Remove the passages that an earlier document has too."""
    return remove_passages(
        docs, find_repeated_passages(docs, Seeding(options.min_words))
    )


def mix(docs: DataFrame, options: Namespace) -> DataFrame:
    """Thin out or repeat documents until the sources have given shares of the words."""
    weights = docs.sparkSession.read.csv(
        options.weights, "source string, weight double", header=True
    )
    return mix_sources(docs, weights, options.share, seed=options.seed)


def shard(docs: DataFrame, options: Namespace) -> None:
    """Write the documents in random order as shards of equal length."""
    write_shards(docs, options.output, options.shards, options.seed)


def pack(docs: DataFrame, options: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    tokenizer = read_tokenizer_definition(options.tokenizer, options.tokenizer_dir)
    return build_packed_sequences(
        pack_pieces(
            tokenize_into_pieces(docs, tokenizer, options.length, options.end_id),
            options.length,
        )
    )


def _read_labels(docs: DataFrame, path: str, name: str) -> DataFrame:
    return docs.sparkSession.read.parquet(path).select(
        "doc_id", F.col(name).alias("label")
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "hostsieve.llm", description="Prepare a text corpus for training, on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Command, **defaults: object) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        command.add_argument("input", help="Parquet table with doc_id and text")
        command.add_argument("output", help="folder that doesn't exist yet")
        for name, default in defaults.items():
            command.add_argument(
                f"--{name.replace('_', '-')}",
                type=type(default),
                default=default,
                help="%(default)s",
            )
        return command

    add(filter_rules)
    command = add(filter_quality, threshold=queries.GOOD_FROM)
    command.add_argument("--labels", required=True, help=_LABELS_HELP.format("quality"))
    add(filter_toxic, threshold=queries.TOXIC_FROM).add_argument(
        "--labels", help=_LABELS_HELP.format("toxic")
    )
    add(redact_personal_data)
    add(drop_copies).add_argument(
        "--keep",
        choices=("smallest", "largest"),
        default="smallest",
        help="which id stays",
    )
    add(drop_near_copies, percent=Similarity.percent)
    add(cut_passages, min_words=Seeding.min_words)
    add(mix, share=1.0, seed=0).add_argument(
        "--weights", required=True, help="CSV with the header source,weight"
    )
    add(shard, shards=queries.SHARDS, seed=0)
    command = add(
        pack,
        tokenizer=queries.TOKENIZER,
        length=queries.SEQUENCE_TOKENS,
        end_id=queries.END_OF_DOCUMENT,
    )
    command.add_argument(
        "--tokenizer-dir", help="folder of the tokenizer file; by default TOKENIZER_DIR"
    )
    return parser
