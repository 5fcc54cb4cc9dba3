"""Sentiment analytics over archives of forum posts."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from threadmood.functions.times import as_utc, as_width
from threadmood.learning.classifier import TrainedClassifier
from threadmood.operators.history import DEDUP_KEYS
from threadmood.plans import (
    analysis,
    backfill,
    buckets,
    collect,
    dashboard,
    ingest,
    rescoring,
    tracing,
    training,
    validation,
)
from threadmood.queries.catalog import named_queries
from threadmood.scoring.pretrained import load_pretrained_scorer
from threadmood.scoring.scorer import Scorer
from threadmood.scoring.starter import build_starter_scorer
from threadmood.session import build_session
from threadmood.sources.outputs import write_parquet
from threadmood.streaming.watch import STREAMING_JOBS, watch


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> None:
    """Run a named query on a directory of tables and preview the result or write it as Parquet."""
    result_df = named_queries()[name].run(spark, data_dir)
    if output_path is None:
        result_df.show(truncate=40)
    else:
        write_parquet(result_df, output_path)


def _parse_limit(text: str) -> int | None:
    return None if text == "none" else int(text)


COMMANDS: dict[str, Callable[..., object]] = {
    "ingest": ingest.load_listings,
    "collect": collect.collect,
    "collect-requests": collect.collect_requested,
    "export": collect.export_posts,
    "import-posts": ingest.import_post_files,
    "import-scores": ingest.import_score_files,
    "import-history": analysis.import_history,
    "score": analysis.score_post_files,
    "clean": analysis.clean_history,
    "clean-files": ingest.clean_each_score_file,
    "bucketize": analysis.bucketize_history,
    "bucketize-communities": buckets.write_community_buckets,
    "run": analysis.run_analysis,
    "update-csv": analysis.update_csv_history,
    "dashboard": dashboard.write_dashboard,
    "community-dashboards": dashboard.write_community_dashboards,
    "workflow": dashboard.run_workflow,
    "backfill": backfill.backfill_history,
    "score-archive": rescoring.score_archive,
    "score-new": rescoring.score_unknown_posts,
    "repair": rescoring.repair_scores,
    "recover-ids": tracing.recover_ids,
    "validate": validation.validate_history,
    "train": training.train_classifier,
    "watch": watch,
    "query": run_query,
}

# argparse settings for job parameters that need custom parsing, choices or help text.
_PARAMETERS = {
    "start": {
        "type": as_utc,
        "help": "first instant, in ISO format; UTC unless it says otherwise",
    },
    "end": {
        "type": as_utc,
        "help": "last instant, included; a date means its midnight",
    },
    "limit": {
        "type": _parse_limit,
        "help": "how many of the newest posts to consider, or 'none'",
    },
    "width": {"type": as_width, "help": "bucket width, such as 15min, H or 1day"},
    "cutoff": {"type": as_utc, "help": "the instant from which posts are held out"},
    "boundaries": {
        "type": as_utc,
        "nargs": "+",
        "help": "the fetch times at which runs end",
    },
    "repeats": {"choices": list(DEDUP_KEYS)},
    "interval": {
        "help": "keep running and look for input this often, such as '1 minute'"
    },
    "inboxes": {"nargs": "+", "help": "the folders in which Parquet files arrive"},
    "job": {"choices": list(STREAMING_JOBS)},
    "name": {"choices": list(named_queries()), "metavar": "name", "help": "see below"},
}


def _format_query_list() -> str:
    lines = [
        f"  {name}\n      {query.run.__doc__}"
        for name, query in named_queries().items()
    ]
    return "\n".join(["queries:", *lines])


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--word-lists", help="folder of word tables; by default the starter lists"
    )
    group.add_argument(
        "--pretrained", help="folder of an ONNX classifier and published lexicons"
    )
    parser.add_argument(
        "--classifier", help="a classifier that this library has trained"
    )
    parser.add_argument(
        "--symbols", action="store_true", help="match emoticons and phrases too"
    )


def _scorer(spark: SparkSession, args: dict[str, object]) -> Scorer:
    """Pop the model options from ``args`` and build a scorer from the selected models."""
    with_symbols = args.pop("symbols", False)
    if "pretrained" in args:
        scorer = load_pretrained_scorer(
            spark, args.pop("pretrained"), with_symbols=with_symbols
        )
    elif "word_lists" in args:
        scorer = Scorer.load(spark, args.pop("word_lists"), with_symbols=with_symbols)
    else:
        scorer = build_starter_scorer(spark)
    if "classifier" in args:
        scorer = replace(
            scorer, classifier=TrainedClassifier.load(args.pop("classifier"))
        )
    if not scorer.word_models and scorer.classifier is None:
        raise SystemExit("No model could be loaded, so every score would be missing.")
    return scorer


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per job; required parameters are positional and the rest are options."""
    parser = argparse.ArgumentParser(prog="threadmood", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command_name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            command_name,
            help=description.splitlines()[0],
            description=description,
            epilog=_format_query_list() if job is run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            if name == "scorer":
                _add_model_options(subparser)
            elif parameter.default is parameter.empty:
                subparser.add_argument(name, **_PARAMETERS.get(name, {}))
            else:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", **_PARAMETERS.get(name, {})
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("threadmood").setLevel(logging.INFO)
    job = COMMANDS[args.pop("command")]
    spark = build_session()
    if "scorer" in inspect.signature(job).parameters:
        args["scorer"] = _scorer(spark, args)
    job(spark, **args)
