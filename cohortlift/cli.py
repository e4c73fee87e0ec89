"""Command line for the main jobs.

    spark-submit --py-files cohortlift.zip cohortlift/cli.py build-cohort --data DIR --out DIR
    spark-submit --py-files cohortlift.zip cohortlift/cli.py train-and-report \
        --labelled PATH --to-score PATH --out DIR
    spark-submit --py-files cohortlift.zip cohortlift/cli.py score --model DIR --cohort PATH --out PATH

(or ``python -m cohortlift.cli ...`` where PySpark is installed).

Cohort paths are Parquet tables (``--format csv`` reads headered CSV and finds the
types).  ``--user-column``, ``--date-column`` and ``--label-column`` name the columns
of other tables; all columns besides these and each ``--ignore-column`` are features.
Settings default to the library's: test share 0.2, seed 42, top 10%, threshold 0.5
and 150 trees of learning rate 0.05.
"""

from __future__ import annotations

import argparse
import datetime as dt

from cohortlift import jobs
from cohortlift.columns import DEFAULT_COLUMNS, CohortColumns
from cohortlift.ml.model import ModelSettings
from cohortlift.plans import training
from cohortlift.session import build_session
from cohortlift.sources.tables import read_cohort


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohortlift")
    sub = parser.add_subparsers(dest="command", required=True)

    build = sub.add_parser("build-cohort", help="build and write the labelled cohort from the raw feeds")
    build.add_argument("--data", required=True, help="folder of <table>.parquet feeds")
    build.add_argument("--out", required=True)
    build.add_argument("--first", type=_date, default=jobs.TRAIN_DAYS[0])
    build.add_argument("--last", type=_date, default=jobs.TRAIN_DAYS[1])
    build.add_argument("--label-days", type=int, default=7)

    train = sub.add_parser("train-and-report", help="fit, evaluate, score and write every report")
    train.add_argument("--labelled", required=True)
    train.add_argument("--to-score", required=True)
    train.add_argument("--out", required=True)
    train.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    train.add_argument("--top-percent", type=float, default=10)
    train.add_argument("--test-size", type=float, default=0.2)
    train.add_argument("--seed", type=int, default=42)
    train.add_argument("--trees", type=int, default=150)

    score = sub.add_parser("score", help="rank a cohort with a saved model")
    score.add_argument("--model", required=True)
    score.add_argument("--cohort", required=True)
    score.add_argument("--out", required=True)
    score.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    for command in (train, score):
        command.add_argument("--user-column", default=DEFAULT_COLUMNS.user_id)
        command.add_argument("--date-column", default=DEFAULT_COLUMNS.cohort_date)
        command.add_argument("--label-column", default=DEFAULT_COLUMNS.label)
        command.add_argument("--ignore-column", action="append", default=list(DEFAULT_COLUMNS.ignored))

    args = parser.parse_args(argv)
    spark = build_session(app_name=f"cohortlift-{args.command}")
    if args.command == "build-cohort":
        accepted, rejected = jobs.build_training_cohort_into(spark, args.data, args.out, args.first, args.last,
                                                             args.label_days)
        print(f"{accepted.count()} rows to train on in {args.out}/accepted; "
              f"{rejected.count()} reasons to reject others in {args.out}/quarantine")
        spark.stop()
        return
    columns = CohortColumns(args.user_column, args.date_column, args.label_column, tuple(args.ignore_column))
    if args.command == "train-and-report":
        settings = ModelSettings(num_trees=args.trees, seed=args.seed)
        training.train_on_files(spark, args.labelled, args.to_score, args.out, columns, args.format, settings,
                                args.top_percent, args.test_size, args.seed)
    else:
        cohort = read_cohort(spark, args.cohort, args.format)
        training.score_cohort(spark, args.model, cohort, out_path=args.out, cols=columns).count()
    spark.stop()


if __name__ == "__main__":
    main()
