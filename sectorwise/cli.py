"""The command line: one command per job. Run ``python -m sectorwise --help`` for the list."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from sectorwise.functions.lexicon import ENGLISH_STOP_WORDS, INFORMATIVE_WORDS
from sectorwise.jobs import (
    end_to_end,
    evaluation,
    linking,
    preparation,
    scoring,
    splitting,
    training,
    updating,
)
from sectorwise.jobs.refresh import RegisterState
from sectorwise.models.concept_knn import ConceptSettings
from sectorwise.models.forest import ForestModel, ForestSettings
from sectorwise.models.level_knn import LevelSettings
from sectorwise.models.saved import load_model
from sectorwise.models.sweep import Grid
from sectorwise.operators import leakage, splits, wide_pivot
from sectorwise.operators.tfidf import TermRule
from sectorwise.runtime import build_session
from sectorwise.sources import files
from sectorwise.sources.extracts import IGNORED_FILE_PATTERNS, read_delivery_folder
from sectorwise.sources.processed import read_processed
from sectorwise.sources.tables import read_parquet, collect_stop_words, write_output
from sectorwise.streaming.codings import LabelStream
from sectorwise.streaming.records import RecordStream
from sectorwise.streaming.requests import AnswerStream, RequestMonitorStream
from sectorwise.streaming.reviews import DailyAccuracyStream
from sectorwise.streaming.source import StreamSource
from sectorwise.streaming.vocabulary import VocabularyStream

Args = argparse.Namespace

_PATH_HELP = {
    "delivery": "folder of raw tab-separated extracts",
    "processed": "the processed table: Parquet, or tab-separated text if the path ends in .tsv",
    "organizations": "Parquet table of stored organizations",
    "holdout": "labeled rows to test on, in the layout of the processed table",
    "concepts": "Parquet table of stored concepts",
    "codings": "Parquet table of stored codings",
    "requests": "Parquet table of prediction requests",
    "model": "folder of a saved model",
    "inbox": "folder into which Parquet files are dropped, or a .json file that describes any other source",
    "output": "folder for the job's tables",
}

# Each stream's input table, and how to set it up.
_STREAMS = {
    "records": ("raw_org_lines", lambda spark, args: RecordStream(spark, args.output)),
    "labels": ("org_categories", lambda spark, args: LabelStream(spark, args.output)),
    "vocabulary": (
        "labeled_orgs",
        lambda spark, args: VocabularyStream(
            spark, args.output, _load_stop_words(spark, args)
        ),
    ),
    "answers": (
        "name_requests",
        lambda spark, args: AnswerStream(spark, args.output, args.model),
    ),
    "monitor": (
        "name_requests",
        lambda spark, args: RequestMonitorStream(spark, args.output, args.model),
    ),
    "accuracy": (
        "reviewed_guesses",
        lambda spark, args: DailyAccuracyStream(spark, args.output),
    ),
}


def _load_stop_words(spark: SparkSession, args: Args) -> tuple[str, ...]:
    listed = ENGLISH_STOP_WORDS
    if args.stop_words:
        listed = collect_stop_words(read_parquet(spark, args.stop_words, "stop_words"))
    return tuple(word for word in listed if word not in args.keep_words)


def _delivery(spark: SparkSession, args: Args) -> DataFrame:
    return read_delivery_folder(
        spark,
        args.delivery,
        [*IGNORED_FILE_PATTERNS, *args.ignore],
        args.universal_newlines,
    )


def _build_term_rule(args: Args) -> TermRule:
    return TermRule(
        args.analyzer,
        *args.ngrams,
        args.min_df,
        args.max_df,
        args.max_terms,
        not args.raw_counts,
    )


def _build_level_settings(args: Args) -> LevelSettings:
    word = TermRule("word", *args.word_ngrams)
    char = TermRule("char", *args.char_ngrams)
    return LevelSettings(args.k, word, char, args.min_conf, not args.approximate_chars)


def _build_split(spark: SparkSession, args: Args, by: str) -> splits.Split:
    processed = read_processed(spark, args.processed)
    draw = (args.test_share, args.seed)
    if by == "linked-group":
        return leakage.split_by_linked_group(
            splits.with_group_keys(processed, _load_stop_words(spark, args)), *draw
        )
    if by == "group":
        return splits.by_group(processed, _load_stop_words(spark, args), *draw)
    return (
        splits.by_row(processed, *draw)
        if by == "row"
        else splits.by_concept(processed, *draw)
    )


def _show(table: DataFrame) -> None:
    table.show(truncate=False)


def clean(spark: SparkSession, args: Args) -> None:
    """Repair the broken records of a delivery and write clean files."""
    preparation.clean(_delivery(spark, args), args.output)


def prepare(spark: SparkSession, args: Args) -> None:
    """Build the processed table from a delivery."""
    preparation.prepare(_delivery(spark, args), args.output)


def merge(spark: SparkSession, args: Args) -> None:
    """Merge a delivery's organizations into the register, which starts from the stored table."""
    preparation.initialize_register(
        read_parquet(spark, args.organizations, "organizations"), args.output
    )
    preparation.upsert_delivery(_delivery(spark, args), args.output)


def refresh(spark: SparkSession, args: Args) -> None:
    """Apply a delivery to the register, which starts from the stored tables, and update the processed table."""
    state = RegisterState(spark, args.output)
    if args.start_from:
        names = ("organizations", "org_categories", "org_concepts")
        state.start(
            *[
                read_parquet(spark, path, name)
                for path, name in zip(args.start_from, names)
            ]
        )
    _show(state.apply(_delivery(spark, args)).groupBy("change").count())
    if args.export:
        write_output(state.training_rows(), args.output, "training_rows")


def trace(spark: SparkSession, args: Args) -> None:
    """List every physical line of a delivery with its line end and the number of its record."""
    write_output(
        preparation.trace_record_lineage(
            spark, args.delivery, [*IGNORED_FILE_PATTERNS, *args.ignore]
        ),
        args.output,
        "lines",
    )


def pivot(spark: SparkSession, args: Args) -> None:
    """Write the codings as a wide table, with one column for every level that occurs."""
    codings = read_parquet(spark, args.codings, "org_categories")
    write_output(
        wide_pivot.pivot_levels(codings, args.max_levels), args.output, "levels"
    )


def split(spark: SparkSession, args: Args) -> None:
    """Split the processed table into a train and a test side, and report what is left out."""
    splitting.write_split(_build_split(spark, args, args.by), args.output)


def train_concept(spark: SparkSession, args: Args) -> None:
    """Train, test and save the concept model."""
    sides = _build_split(spark, args, args.split)
    settings = ConceptSettings(args.k, _build_term_rule(args), args.threshold)
    _show(
        training.train_concept_model(
            sides, _load_stop_words(spark, args), args.output, settings
        ).metrics
    )


def train_level(spark: SparkSession, args: Args) -> None:
    """Train, test and save the level model."""
    sides = _build_split(spark, args, "group")
    stop_words = _load_stop_words(spark, args)
    _show(
        training.train_level_model(
            sides, stop_words, args.output, _build_level_settings(args)
        ).metrics
    )


def train_forest(spark: SparkSession, args: Args) -> None:
    """Train, test and save one random forest per level."""
    sides = _build_split(spark, args, "concept")
    settings = ForestSettings(
        _build_term_rule(args),
        args.trees,
        args.seed,
        args.max_depth,
        max_training_rows=args.max_rows,
    )
    _show(
        training.train_forests(
            sides, _load_stop_words(spark, args), args.output, settings
        ).metrics
    )


def tune(spark: SparkSession, args: Args) -> None:
    """Rank the level model's settings and save the best model."""
    sides = _build_split(spark, args, "group")
    stop_words = _load_stop_words(spark, args)
    grid = Grid(exact_chars=not args.approximate_chars)
    _show(
        training.tune_level_model(sides, stop_words, args.output, grid).orderBy("place")
    )


def tune_concept(spark: SparkSession, args: Args) -> None:
    """Rank the concept model's settings and save the best model."""
    sides = _build_split(spark, args, args.split)
    stop_words = _load_stop_words(spark, args)
    _show(training.tune_concept_model(sides, stop_words, args.output).orderBy("place"))


def compare(spark: SparkSession, args: Args) -> None:
    """Run all four training jobs and compare their scores."""
    processed = read_processed(spark, args.processed)
    stop_words = _load_stop_words(spark, args)
    _show(
        training.compare_models(
            processed, stop_words, args.output, args.test_share, args.seed
        )
    )


def evaluate(spark: SparkSession, args: Args) -> None:
    """Test any saved model on a labeled table."""
    _show(
        evaluation.evaluate_saved_model(
            args.model, read_processed(spark, args.holdout), args.output
        )
    )


def check_forest(spark: SparkSession, args: Args) -> None:
    """Compare saved forests' accuracy on the table that they were fitted on and on a test table."""
    train = read_processed(spark, args.processed)
    test = read_processed(spark, args.holdout)
    _show(evaluation.report_forest_fit(args.model, train, test, args.output))


def update(spark: SparkSession, args: Args) -> None:
    """Add newly coded rows to a saved level model, and list the answers to past requests that change."""
    added = read_processed(spark, args.processed)
    requests = read_parquet(spark, args.requests, "name_requests")
    answers = updating.update_level_model(args.model, added, requests, args.output)
    _show(answers.groupBy("changed_levels").count().orderBy("changed_levels"))


def index(spark: SparkSession, args: Args) -> None:
    """Copy a saved neighbour model, adding the postings from which 'predict' answers single names."""
    model = load_model(spark, args.model)
    if isinstance(model, ForestModel) or files.to_qualified_uri(
        spark, args.model
    ) == files.to_qualified_uri(spark, args.output):
        raise SystemExit("give a neighbour model, and another folder for its copy")
    model.save(args.output, for_lookups=True)


def audit(spark: SparkSession, args: Args) -> None:
    """List the hand-coded rows whose labels the other organizations contradict."""
    evaluation.audit_labels(
        read_processed(spark, args.processed),
        _load_stop_words(spark, args),
        args.output,
    )


def compare_preparations(spark: SparkSession, args: Args) -> None:
    """Measure what each step of name preparation is worth to the level model."""
    processed = read_processed(spark, args.processed)
    holdout = read_processed(spark, args.holdout)
    preparations = evaluation.one_step_changed(
        processed, _load_stop_words(spark, args), args.keep_words or INFORMATIVE_WORDS
    )
    _show(
        evaluation.compare_preparations(processed, holdout, preparations, args.output)
    )


def predict(spark: SparkSession, args: Args) -> None:
    """Print any saved model's answers for the given names, as one line of JSON each."""
    model = load_model(spark, args.model)
    for name in args.names:
        print(json.dumps({"name_org": name, **model.answer(name)}, ensure_ascii=False))


def score(spark: SparkSession, args: Args) -> None:
    """Answer a table of requests from a saved level model."""
    requests = read_parquet(spark, args.requests, "name_requests")
    scoring.score_requests(requests, args.model, args.output, args.similar_names)


def explain(spark: SparkSession, args: Args) -> None:
    """Show the nearest names behind a saved level model's answer to each request."""
    requests = read_parquet(spark, args.requests, "name_requests")
    scoring.explain_requests(requests, args.model, args.output, args.similar_names)


def suggest_links(spark: SparkSession, args: Args) -> None:
    """Propose a concept for each stored organization that has none."""
    organizations = read_parquet(spark, args.organizations, "organizations")
    concepts = read_parquet(spark, args.concepts, "org_concepts")
    linking.suggest_links(
        organizations, concepts, _load_stop_words(spark, args), args.output
    )


def classify_register(spark: SparkSession, args: Args) -> None:
    """Guess the labels of the stored organizations that are not fully coded."""
    organizations = read_parquet(spark, args.organizations, "organizations")
    codings = read_parquet(spark, args.codings, "org_categories")
    scoring.classify_register(organizations, codings, args.model, args.output)


def fill_labels(spark: SparkSession, args: Args) -> None:
    """Merge predictions into the missing labels of a copy of the processed table."""
    scoring.fill_labels(read_processed(spark, args.processed), args.model, args.output)


def run_all(spark: SparkSession, args: Args) -> None:
    """Prepare, train and score in one run, going on after the last finished stage."""
    lines = _delivery(spark, args)
    requests = read_parquet(spark, args.requests, "name_requests")
    end_to_end.run_end_to_end(
        lines,
        requests,
        _load_stop_words(spark, args),
        args.output,
        _build_level_settings(args),
    )


def stream(spark: SparkSession, args: Args) -> None:
    """Keep a table up to date from files that arrive in a folder, or from any other streaming source."""
    table, build = _STREAMS[args.table]
    if args.inbox.endswith(".json"):
        source = StreamSource.from_file(spark, args.inbox)
    else:
        limit = (
            {"maxFilesPerTrigger": str(args.files_per_batch)}
            if args.files_per_batch
            else {}
        )
        source = StreamSource("parquet", {"path": args.inbox, **limit})
    queries = source.feed(build(spark, args), table, args.interval)
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def _frequency_bound(text: str) -> int | float:
    return int(text) if text.isdigit() else float(text)


def _add_stop_word_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--stop-words",
        help="Parquet table with a column 'word' (default: an English list)",
    )
    parser.add_argument(
        "--keep-words",
        nargs="+",
        default=(),
        metavar="WORD",
        help="words that are never dropped",
    )


def _add_split_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--test-share",
        type=Fraction,
        default=splits.TEST_FRACTION,
        help="such as 0.25 or 1/3",
    )
    parser.add_argument("--seed", type=int, default=splits.SEED)


def _add_ngram_range_option(
    parser: argparse.ArgumentParser, option: str, rule: TermRule
) -> None:
    default = (rule.shortest, rule.longest)
    parser.add_argument(
        option,
        type=int,
        nargs=2,
        default=default,
        metavar=("MIN", "MAX"),
        help="term lengths",
    )


def _add_term_options(parser: argparse.ArgumentParser, rule: TermRule) -> None:
    bound = "rows that may hold a term: a count, or a share if written with a dot"
    _add_stop_word_options(parser)
    _add_ngram_range_option(parser, "--ngrams", rule)
    parser.add_argument("--analyzer", choices=["word", "char"], default=rule.analyzer)
    parser.add_argument(
        "--min-df", type=_frequency_bound, default=rule.min_df, help=f"fewest {bound}"
    )
    parser.add_argument(
        "--max-df", type=_frequency_bound, default=rule.max_df, help=f"most {bound}"
    )
    parser.add_argument("--max-terms", type=int, default=rule.max_terms)
    parser.add_argument(
        "--raw-counts",
        action="store_true",
        help="weight by a term's count, not by its logarithm",
    )


def _add_search_options(parser: argparse.ArgumentParser) -> None:
    _add_stop_word_options(parser)
    parser.add_argument(
        "--approximate-chars",
        action="store_true",
        help="use the linear-time character search",
    )


def _add_level_options(parser: argparse.ArgumentParser) -> None:
    _add_search_options(parser)
    _add_ngram_range_option(parser, "--word-ngrams", LevelSettings.word)
    _add_ngram_range_option(parser, "--char-ngrams", LevelSettings.char)
    parser.add_argument(
        "-k", type=int, default=LevelSettings.k, help="neighbours that vote"
    )
    parser.add_argument(
        "--min-conf",
        type=float,
        default=LevelSettings.min_conf,
        help="what a word vote must beat",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sectorwise",
        description="Prepare and classify a register of organizations.",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Args], None], *paths: str
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for path in paths:
            added.add_argument(path, help=_PATH_HELP[path])
        if "delivery" in paths:
            added.add_argument(
                "--ignore",
                nargs="+",
                default=(),
                metavar="PATTERN",
                help="files that are no extracts",
            )
        if "delivery" in paths and run is not trace:
            added.add_argument(
                "--universal-newlines",
                action="store_true",
                help="let a lone CR end a line too",
            )
        return added

    command(clean, "delivery", "output")
    command(prepare, "delivery", "output")
    command(merge, "organizations", "delivery", "output")
    command(trace, "delivery", "output")
    command(pivot, "codings", "output").add_argument(
        "--max-levels", type=int, default=wide_pivot.MAX_LEVELS
    )
    refreshing = command(refresh, "delivery", "output")
    stored = ("ORGANIZATIONS", "CODINGS", "CONCEPTS")
    refreshing.add_argument(
        "--start-from",
        nargs=3,
        metavar=stored,
        help="the Parquet tables of the first state",
    )
    refreshing.add_argument(
        "--export",
        action="store_true",
        help="also write the whole table for the training jobs",
    )

    sides = command(split, "processed", "output")
    _add_stop_word_options(sides)
    sides.add_argument(
        "--by", choices=["row", "concept", "group", "linked-group"], default="group"
    )

    concept = command(train_concept, "processed", "output")
    _add_term_options(concept, ConceptSettings.terms)
    concept.add_argument("--split", choices=["row", "concept"], default="concept")
    concept.add_argument(
        "-k", type=int, default=ConceptSettings.k, help="neighbours that vote"
    )
    concept.add_argument(
        "--threshold",
        type=float,
        default=ConceptSettings.threshold,
        help="least voting similarity",
    )

    forest = command(train_forest, "processed", "output")
    _add_term_options(forest, ForestSettings.terms)
    forest.add_argument("--trees", type=int, default=ForestSettings.trees)
    forest.add_argument("--max-depth", type=int, default=ForestSettings.max_depth)
    forest.add_argument(
        "--max-rows",
        type=int,
        default=ForestSettings.max_training_rows,
        help="rows to learn from",
    )

    level, tuning, concept_tuning, comparison = (
        command(job, "processed", "output")
        for job in (train_level, tune, tune_concept, compare)
    )
    _add_level_options(level)
    _add_search_options(tuning)
    _add_stop_word_options(concept_tuning)
    concept_tuning.add_argument("--split", choices=["row", "concept"], default="row")
    _add_stop_word_options(comparison)
    for splitting_job in (
        sides,
        concept,
        forest,
        level,
        tuning,
        concept_tuning,
        comparison,
    ):
        _add_split_options(splitting_job)

    command(evaluate, "model", "holdout", "output")
    command(check_forest, "model", "processed", "holdout", "output")
    command(update, "model", "processed", "requests", "output")
    command(index, "model", "output")
    _add_stop_word_options(command(audit, "processed", "output"))
    _add_stop_word_options(
        command(compare_preparations, "processed", "holdout", "output")
    )

    command(predict, "model").add_argument("names", nargs="+")
    for job, shown in (
        (score, scoring.SIMILAR_NAMES),
        (explain, scoring.EXPLAINED_NAMES),
    ):
        serving = command(job, "model", "requests", "output")
        serving.add_argument(
            "--similar-names",
            type=int,
            default=shown,
            help="names to show, up to the model's k",
        )
    _add_stop_word_options(
        command(suggest_links, "organizations", "concepts", "output")
    )
    command(classify_register, "model", "organizations", "codings", "output")
    command(fill_labels, "model", "processed", "output")
    _add_level_options(command(run_all, "delivery", "requests", "output"))

    streams = command(stream).add_subparsers(required=True, dest="table")
    for name, (table, _) in _STREAMS.items():
        follower = streams.add_parser(
            name, help=f"from files with the columns of {table}"
        )
        for path in (
            ("model", "inbox", "output")
            if table == "name_requests"
            else ("inbox", "output")
        ):
            follower.add_argument(path, help=_PATH_HELP[path])
        follower.add_argument(
            "--interval",
            help="such as '1 minute' (default: stop once the inbox is drained)",
        )
        follower.add_argument("--files-per-batch", type=int)
        if name == "vocabulary":
            _add_stop_word_options(follower)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.run(build_session(args.master), args)
