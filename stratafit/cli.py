"""Factorize ratings, load them, score pairs, or run a ready-made plan."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from stratafit.errors import DivergenceError
from stratafit.jobs import factorize
from stratafit.jobs.exported_model import score_with_exported_model
from stratafit.jobs.ingest import load_ratings
from stratafit.params import DEGREE_SCOPES, GUARDS, TrainingParams
from stratafit.plans.catalog import available_plans, run_plan
from stratafit.sources.filesystem import SharedPath, check_outputs
from stratafit.sources.rating_text import LAYOUTS
from stratafit.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit code 0 on success, 1 on divergence, or 2 on invalid input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stratafit").setLevel(logging.INFO)
    try:
        args.run(args)
    except (AnalysisException, DivergenceError, ValueError) as error:
        print(f"stratafit: {error}", file=sys.stderr)
        return 1 if isinstance(error, DivergenceError) else 2
    return 0


def _run_factorize(args: argparse.Namespace) -> None:
    params = _params(args, guard=args.guard, degree_scope=args.degree_scope)
    factorize.factorize(
        _get_spark_session(),
        args.input,
        args.w,
        args.h,
        params,
        **_get_text_options(args),
    )


def _run_converge(args: argparse.Namespace) -> None:
    params = _params(args)
    result = factorize.factorize_until_converged(
        _get_spark_session(),
        args.input,
        args.w,
        args.h,
        params,
        **_get_text_options(args),
    )
    print(result.passes_before_last)


def _run_factorize_table(args: argparse.Namespace) -> None:
    params = _params(args, degree_scope=args.degree_scope)
    factorize.factorize_table(
        _get_spark_session(), args.ratings, args.model, args.quarantine, params
    )


def _load(args: argparse.Namespace) -> None:
    load_ratings(
        _get_spark_session(), args.inputs, args.table, **_get_text_options(args)
    )


def _run_score(args: argparse.Namespace) -> None:
    spark = _get_spark_session()
    check_outputs(spark, [args.pairs], [args.predictions, args.report])
    pairs = spark.read.parquet(args.pairs)
    score_with_exported_model(
        pairs, args.w, args.h, args.rank, args.predictions, args.report
    )


def _run_plan(args: argparse.Namespace) -> None:
    plan = available_plans().get(args.name)
    if plan is None:
        raise ValueError(
            f"there is no plan {args.name!r}; 'stratafit plans' lists them"
        )
    spark = _get_spark_session()
    if SharedPath(spark, args.output_dir).overlaps(args.data_dir):
        raise ValueError("the output folder must lie apart from the folder of tables")
    result = run_plan(plan, spark, args.data_dir, args.output_dir)
    write_table(result, f"{args.output_dir}/result").show()


def _list_plans(args: argparse.Namespace) -> None:
    docs = {name: inspect.getdoc(plan) for name, plan in available_plans().items()}
    sys.stdout.write(
        "".join(f"{name}: {doc.splitlines()[0]}\n" for name, doc in docs.items())
    )


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("stratafit").getOrCreate()


def _params(args: argparse.Namespace, **overrides: str | None) -> TrainingParams:
    positional = args.rank, args.blocks, args.epochs, args.beta, args.reg
    return TrainingParams(*positional, seed=args.seed, max_id=args.max_id, **overrides)


def _get_text_options(args: argparse.Namespace) -> dict[str, str | None]:
    return {"layout": args.layout, "quarantine": args.quarantine}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stratafit", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    factorize_cmd = add_command(
        "factorize", _run_factorize, "train on text ratings and write W and H as CSV"
    )
    _add_training_args(factorize_cmd, "passes over the ratings")
    _add_text_job_args(factorize_cmd)
    factorize_cmd.add_argument(
        "--guard", choices=GUARDS, help="loss that every update must lower"
    )
    factorize_cmd.add_argument("--degree-scope", choices=DEGREE_SCOPES, default="block")

    converge_cmd = add_command(
        "converge", _run_converge, "the same, until the squared error stops falling"
    )
    _add_training_args(converge_cmd, "most passes to make")
    _add_text_job_args(converge_cmd)

    table_cmd = add_command(
        "factorize-table", _run_factorize_table, "train on Parquet and write Parquet"
    )
    _add_training_args(table_cmd, "passes over the ratings")
    table_cmd.add_argument("ratings", help="table with user_id, item_id and rating")
    table_cmd.add_argument("model", help="folder for the user and item factor tables")
    table_cmd.add_argument("quarantine", help="table for the invalid rows")
    table_cmd.add_argument("--degree-scope", choices=DEGREE_SCOPES, default="global")

    load_cmd = add_command("load", _load, "load text ratings into one Parquet table")
    load_cmd.add_argument("inputs", nargs="+", help="files, folders or patterns")
    load_cmd.add_argument("table", help="table to write")
    _add_text_options(load_cmd)

    score_cmd = add_command(
        "score", _run_score, "predict pairs with a model in positional CSV"
    )
    score_cmd.add_argument("rank", type=int, help="entries per vector")
    score_cmd.add_argument("w", help="W, with a line per user")
    score_cmd.add_argument("h", help="H, with a column per item")
    score_cmd.add_argument("pairs", help="table with user_id and item_id")
    score_cmd.add_argument("predictions", help="table to write")
    score_cmd.add_argument("report", help="table for the ids with a broken vector")

    plan_cmd = add_command(
        "plan", _run_plan, "run a ready-made plan over a folder of tables"
    )
    plan_cmd.add_argument("name")
    plan_cmd.add_argument("data_dir")
    plan_cmd.add_argument(
        "output_dir", help="takes 'result' and whatever else the plan writes"
    )

    add_command("plans", _list_plans, "list the ready-made plans")
    return parser


def _add_training_args(parser: argparse.ArgumentParser, epochs_help: str) -> None:
    parser.add_argument("rank", type=int, help="entries per vector")
    parser.add_argument("blocks", type=int, help="blocks per axis")
    parser.add_argument("epochs", type=int, help=epochs_help)
    parser.add_argument("beta", type=float, help="decay of the step")
    parser.add_argument(
        "reg", type=float, metavar="lambda", help="weight of the L2 penalty"
    )
    parser.add_argument("--seed", type=int, default=TrainingParams.seed)
    parser.add_argument(
        "--max-id", type=int, help="refuse input with a larger user or item id"
    )


def _add_text_job_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "input", help="a triples file, or a folder with one file per item"
    )
    parser.add_argument("w", help="folder for W, with a line per user")
    parser.add_argument("h", help="folder for H, with a column per item")
    _add_text_options(parser)


def _add_text_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--layout", choices=LAYOUTS, default="auto")
    parser.add_argument(
        "--quarantine", help="table for invalid lines; without it they are errors"
    )
