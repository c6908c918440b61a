"""The corpus operators as jobs from Parquet to Parquet. Run ``python -m sectorwise.llm --help`` for the list.

No job replaces anything: an output that exists is refused before any work is done.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from sectorwise.llm import (
    context_tree,
    decontamination,
    fingerprints,
    jaccard_join,
    language_model,
    licenses,
    packing,
    quality,
    resampling,
    substrings,
    token_counts,
    token_shards,
    warc,
)
from sectorwise.llm.chosen_path import Target
from sectorwise.llm.manifest import Manifest, Shape
from sectorwise.llm.shingles import SHINGLE_WORDS
from sectorwise.llm.tokenizer import END_ID
from sectorwise.runtime import build_session
from sectorwise.sources import files

Args = argparse.Namespace
# A job returns the table to store as its output, or else writes its own files there.
Job = Callable[[SparkSession, Args], DataFrame | None]

_TABLE_HELP = {
    "docs": "Parquet table of doc_id, text",
    "pages": "Parquet table of page_id, url, html",
    "labels": "Parquet table of doc_id, quality (0 or 1)",
    "benchmark": "Parquet table of item_id, text",
    "target": "Parquet table with a column text",
    "corpus": "Parquet table of doc_id, source, lang, n_chars, text",
    "trees": "output of count-tokens or apply-edits",
    "revisions": "Parquet table of doc_id, edits (a list of position, deleted, inserted)",
}
_PATH_HELP = {
    "archives": "output of archive, or any folder of *.warc.gz files",
    "shards": "output of write-shards",
    "model": "output of fit-quality",
    "manifest": "output of seal",
    "output": "a path that doesn't exist yet",
}


def archive(spark: SparkSession, args: Args) -> None:
    """Write web pages as WARC archives, in which repeated payloads are stored once."""
    warc.write_archives(args.pages, args.output)


def extract(spark: SparkSession, args: Args) -> DataFrame:
    """Read and verify the records of WARC archives, and give revisits their payloads."""
    has_manifest = files.exists(spark, files.join_path(args.archives, warc.MANIFEST))
    listed = (warc.written_archives if has_manifest else warc.find_archives)(
        spark, args.archives
    )
    return warc.resolve_revisits(
        warc.read_archives(listed, strict=not args.report_damage)
    )


def fit_quality(spark: SparkSession, args: Args) -> None:
    """Learn weighted rules of quality from labelled documents, and save them as JSON."""
    quality.RuleModel.fit(args.docs, args.labels, args.max_rows).save(
        spark, args.output
    )


def score_quality(spark: SparkSession, args: Args) -> DataFrame:
    """Score documents by saved rules."""
    model = quality.RuleModel.load(spark, args.model)
    return (model.keep_good if args.filter else model.score)(args.docs, args.threshold)


def find_copies(spark: SparkSession, args: Args) -> DataFrame:
    """Sort documents into classes of exact and near copies."""
    operator = (
        jaccard_join.drop_near_duplicates
        if args.filter
        else jaccard_join.similarity_classes
    )
    return operator(args.docs, Target(args.threshold, args.recall), args.words)


def find_leaks(spark: SparkSession, args: Args) -> DataFrame:
    """List the verbatim and edited benchmark items in documents."""
    operator = decontamination.drop_leaks if args.filter else decontamination.find_leaks
    return operator(
        args.docs, args.benchmark, decontamination.Thresholds(args.threshold)
    )


def remove_repeats(spark: SparkSession, args: Args) -> DataFrame:
    """Cut the long passages out of documents that earlier documents have too."""
    return substrings.remove_repeats(args.docs, args.window)


def resample(spark: SparkSession, args: Args) -> DataFrame:
    """Weigh documents by how much they read like a target, and draw a share of them by those weights."""
    operator = resampling.resample if args.filter else resampling.importance_scores
    return operator(
        args.docs,
        args.target,
        draw=resampling.Draw(args.share, args.least_words, args.seed),
    )


def seal(spark: SparkSession, args: Args) -> None:
    """Write a Merkle manifest of a corpus, and print its root."""
    manifest = Manifest.build(args.corpus, Shape(args.fanout))
    manifest.save(args.output)
    print(manifest.root)


def prove(spark: SparkSession, args: Args) -> DataFrame:
    """List the proofs that lead from some documents, or from all, to a manifest's root."""
    proofs = Manifest.load(spark, args.manifest).proofs()
    return proofs.filter(col("doc_id").isin(args.ids)) if args.ids else proofs


def verify(spark: SparkSession, args: Args) -> DataFrame:
    """Check every row of a manifest against a copy of the corpus."""
    manifest = Manifest.load(spark, args.manifest)
    return (manifest.unlisted if args.unlisted else manifest.audit)(args.corpus)


def scan_licenses(spark: SparkSession, args: Args) -> DataFrame:
    """List the licenses that each document states."""
    return licenses.scan_licenses(args.docs)


def score_language(spark: SparkSession, args: Args) -> DataFrame:
    """Score all documents by language models that are learned from some or all of them."""
    return language_model.score_documents(args.docs, expr(args.learn_where), args.depth)


def fingerprint(spark: SparkSession, args: Args) -> DataFrame:
    """Make a similarity digest of each document."""
    if not files.exists(spark, args.ranks):
        files.write_json(
            spark, args.ranks, {"rarity": fingerprints.fit_rarity_ranks(args.docs)}
        )
    if not (rarity := (files.read_json(spark, args.ranks) or {}).get("rarity")):
        raise ValueError(f"{args.ranks} holds no rarity ranks")
    return fingerprints.fingerprint_documents(args.docs, tuple(rarity))


def count_tokens(spark: SparkSession, args: Args) -> DataFrame:
    """Count each document's tokens, in a tree that can follow edits."""
    return token_counts.build_trees(args.docs, args.tokenizer)


def apply_edits(spark: SparkSession, args: Args) -> DataFrame:
    """Edit counted documents, encoding only what the edits touch."""
    return token_counts.apply_edits(args.trees, args.revisions, args.tokenizer)


def pack(spark: SparkSession, args: Args) -> DataFrame:
    """Pack documents into training sequences."""
    return packing.pack_documents(
        args.docs,
        args.tokenizer,
        args.size,
        args.windows,
        args.max_padding,
        args.end_id,
    )


def write_shards(spark: SparkSession, args: Args) -> None:
    """Store documents as searchable shards of token ids."""
    token_shards.write_shards(args.docs, args.output, args.tokenizer, args.end_id)


def find_tokens(spark: SparkSession, args: Args) -> DataFrame:
    """List every occurrence of some token ids in shards."""
    return (token_shards.count_tokens if args.count else token_shards.find_tokens)(
        spark, args.shards, args.ids
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sectorwise.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Job, *inputs: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for path in (*inputs, "output"):
            added.add_argument(path, help=(_TABLE_HELP | _PATH_HELP)[path])
        return added

    def screening(run: Job, threshold: float, *inputs: str) -> argparse.ArgumentParser:
        added = command(run, *inputs)
        added.add_argument(
            "--threshold",
            type=float,
            default=threshold,
            help="from 0 to 1 (default: %(default)s)",
        )
        added.add_argument(
            "--filter",
            action="store_true",
            help="write the documents that stay instead",
        )
        return added

    def encoding(run: Job, *inputs: str) -> argparse.ArgumentParser:
        added = command(run, *inputs)
        added.add_argument(
            "--tokenizer",
            help="a file of the tokenizers library (default: one in $TOKENIZER_DIR)",
        )
        return added

    command(archive, "pages")
    command(extract, "archives").add_argument(
        "--report-damage", action="store_true", help="as rows, without failing"
    )
    fitting = command(fit_quality, "docs", "labels")
    fitting.add_argument(
        "--max-rows",
        type=int,
        default=quality.MAX_TRAINING_ROWS,
        help="labels to learn from",
    )
    screening(score_quality, quality.THRESHOLD, "model", "docs")
    copies = screening(find_copies, Target.threshold, "docs")
    copies.add_argument(
        "--recall",
        type=float,
        default=Target.recall,
        help="for a pair on the threshold",
    )
    copies.add_argument("--words", type=int, default=SHINGLE_WORDS, help="in a shingle")
    screening(find_leaks, decontamination.Thresholds.similarity, "docs", "benchmark")
    repeats = command(remove_repeats, "docs")
    repeats.add_argument(
        "--window",
        type=int,
        default=substrings.WINDOW_WORDS,
        help="words of the shortest passage",
    )
    drawing = command(resample, "docs", "target")
    drawing.add_argument(
        "--share",
        type=Fraction,
        default=resampling.Draw.share,
        help="such as 0.05 or 1/3",
    )
    drawing.add_argument(
        "--least-words",
        type=int,
        default=resampling.Draw.least_words,
        help="of a document to draw",
    )
    drawing.add_argument("--seed", type=int, default=resampling.Draw.seed)
    drawing.add_argument(
        "--filter",
        action="store_true",
        help="write the documents that are drawn instead",
    )
    command(seal, "corpus").add_argument("--fanout", type=int, default=Shape.fanout)
    command(prove, "manifest").add_argument("ids", type=int, nargs="*")
    checking = command(verify, "manifest", "corpus")
    checking.add_argument(
        "--unlisted",
        action="store_true",
        help="write the rows that the manifest lacks instead",
    )
    command(scan_licenses, "docs")
    language = command(score_language, "docs")
    language.add_argument(
        "--learn-where",
        default="true",
        metavar="SQL",
        help="such as \"source = 'books'\"",
    )
    language.add_argument(
        "--depth", type=int, default=context_tree.DEFAULT_DEPTH, help="bytes of context"
    )
    ranks = "JSON file, learned from these documents if it is missing; only digests of the same ranks compare"
    command(fingerprint, "docs").add_argument("--ranks", required=True, help=ranks)

    encoding(count_tokens, "docs")
    encoding(apply_edits, "trees", "revisions")
    packer = encoding(pack, "docs")
    sharder = encoding(write_shards, "docs")
    packer.add_argument(
        "--size", type=int, default=packing.SEQUENCE_TOKENS, help="ids in a sequence"
    )
    packer.add_argument(
        "--windows",
        type=int,
        default=packing.MAX_OPEN_WINDOWS,
        help="sequences that a task keeps open",
    )
    packer.add_argument(
        "--max-padding",
        type=int,
        default=packing.MAX_PADDING,
        help="beyond it, documents are cut",
    )
    for writer in (packer, sharder):
        writer.add_argument(
            "--end-id", type=int, default=END_ID, help="follows each document"
        )
    search = command(find_tokens, "shards")
    search.add_argument("ids", type=int, nargs="+")
    search.add_argument(
        "--count", action="store_true", help="only count the occurrences"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session(args.master)
    if files.exists(spark, args.output):
        raise FileExistsError(f"{args.output} exists already")
    for table in _TABLE_HELP.keys() & vars(args).keys():
        setattr(args, table, spark.read.parquet(getattr(args, table)))
    if (result := args.run(spark, args)) is not None:
        result.write.parquet(args.output)
