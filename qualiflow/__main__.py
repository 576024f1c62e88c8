"""Command line: run or check dataflow specs.

    python -m qualiflow run SPEC.json [--name NAME] [--root FOLDER]
    python -m qualiflow run-all SPEC.json [--root FOLDER]
    python -m qualiflow lint DATAFLOWS_PARQUET RULES_PARQUET

``run`` runs one dataflow of a JSON spec document (the first without ``--name``);
``run-all`` runs every dataflow and prints one summary line per spec; ``lint`` lists the
problems of spec tables. ``--root`` re-roots ``file://`` URIs of the spec into a folder.
The session comes from ``SparkSession.builder`` and so from the usual ``spark-submit``
configuration.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys

from pyspark.sql import SparkSession

from .operators.lint import lint_dataflow_specs
from .plans.dataflow import run_all_dataflows, run_dataflow
from .session import apply_missing
from .spec import SpecError, load_json_spec


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO)
    parser = argparse.ArgumentParser(prog="qualiflow")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one dataflow of a spec document")
    run.add_argument("spec")
    run.add_argument("--name")
    run.add_argument("--root")
    run_all = sub.add_parser("run-all", help="run every dataflow of a spec document")
    run_all.add_argument("spec")
    run_all.add_argument("--root")
    lint = sub.add_parser("lint", help="list the problems of spec tables")
    lint.add_argument("dataflows")
    lint.add_argument("rules")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"qualiflow-{args.command}").getOrCreate()
    apply_missing(spark)
    try:
        if args.command == "lint":
            problems = lint_dataflow_specs(spark.read.parquet(args.dataflows), spark.read.parquet(args.rules))
            for row in problems.collect():
                print(json.dumps(row.asDict()))
            return 0
        specs = load_json_spec(args.spec)
        if args.command == "run-all":
            for row in run_all_dataflows(spark, specs, root=args.root).collect():
                print(json.dumps(row.asDict(), default=str))
            return 0
        if args.name is not None:
            chosen = [s for s in specs if s.name == args.name]
            if not chosen:
                raise SpecError(f"no dataflow named {args.name!r}")
            spec = chosen[0]
        else:
            if len(specs) > 1:
                logging.warning("running the first of %d dataflows; use --name to choose", len(specs))
            spec = specs[0]
        result = run_dataflow(spark, spec, root=args.root)
        print(json.dumps(result.report.first().asDict(), default=str))
        return 0
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
