"""Command-line entry points for the batch jobs.

Run with ``spark-submit -m tablelens`` or ``python -m tablelens``; the session
takes its master and resources from the submit command or Spark's defaults.

    python -m tablelens seasonal-report SRC DST [--format csv|parquet]
    python -m tablelens word-count SRC DST [--format text|parquet]
    python -m tablelens raw-word-count SRC DST [--format text|parquet]
    python -m tablelens sensor-profile DATA_DIR DST
    python -m tablelens sensor-csv-reports SRC DST
    python -m tablelens leaderboard DATA_DIR
    python -m tablelens score-folder FOLDER TABLE
    python -m tablelens warehouse-reports DATA_DIR DATABASE DST

The exit status is 2 when an input path is missing and 1 when the job fails.
"""

from __future__ import annotations

import argparse
import sys


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tablelens", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="job", required=True)
    s = sub.add_parser("seasonal-report", help="per-season PM2.5 report as one CSV file")
    s.add_argument("src")
    s.add_argument("dst")
    s.add_argument("--format", default="csv", choices=["csv", "parquet"])
    for name, text in (("word-count", "('word', n) lines, most frequent first"), ("raw-word-count", "raw space-token counts")):
        w = sub.add_parser(name, help=text)
        w.add_argument("src")
        w.add_argument("dst")
        w.add_argument("--format", default="text", choices=["text", "parquet"])
    e = sub.add_parser("sensor-profile", help="every profile section of the readings feed")
    e.add_argument("data_dir")
    e.add_argument("dst")
    lb = sub.add_parser("leaderboard", help="load the score files, print the top ten students")
    lb.add_argument("data_dir")
    x = sub.add_parser("sensor-csv-reports", help="calendar, wind, pollution and correlation reports of a sensor CSV file")
    x.add_argument("src")
    x.add_argument("dst")
    f = sub.add_parser("score-folder", help="load day folders of score files into a table, print its top ten students")
    f.add_argument("src")
    f.add_argument("table")
    w = sub.add_parser("warehouse-reports", help="load the staff and sales tables and save all reports on them")
    w.add_argument("data_dir")
    w.add_argument("database")
    w.add_argument("dst")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from pyspark.sql import SparkSession

    from tablelens.sources.files import path_exists

    spark = SparkSession.builder.appName(f"tablelens-{args.job}").getOrCreate()
    src = getattr(args, "src", None) or getattr(args, "data_dir", None)
    if not path_exists(spark, src):
        print(f"input path does not exist: {src}", file=sys.stderr)
        return 2
    try:
        if args.job == "seasonal-report":
            from tablelens.plans.jobs import run_seasonal_report

            run_seasonal_report(spark, args.src, args.dst, fmt=args.format)
        elif args.job == "word-count":
            from tablelens.plans.text import run_word_count

            n = run_word_count(spark, args.src, args.dst, fmt=args.format)
            print(f"distinct words: {n}")
        elif args.job == "raw-word-count":
            from tablelens.plans.text import run_raw_word_count

            run_raw_word_count(spark, args.src, args.dst, fmt=args.format)
        elif args.job == "sensor-profile":
            from tablelens.plans.jobs import run_sensor_exploration

            for row in run_sensor_exploration(spark, args.data_dir, args.dst).collect():
                print(f"{row.section}: {row.n_rows} rows")
        elif args.job == "leaderboard":
            from tablelens.plans.scores import daily_leaderboard_job

            for row in daily_leaderboard_job(spark, args.data_dir).collect():
                print(f"{row.student_id}\t{row.student_name}\t{row.avg_score}")
        elif args.job == "sensor-csv-reports":
            from tablelens.plans.jobs import explore_sensor_csv

            explore_sensor_csv(spark, args.src, args.dst)
        elif args.job == "score-folder":
            from tablelens.plans.score_folders import load_score_folder
            from tablelens.plans.scores import top_by_average

            totals = load_score_folder(spark, args.src, args.table).selectExpr("count(*)", "sum(n_rows)", "sum(n_scores)").first()
            print("files: {}, rows: {}, scores: {}".format(*totals))
            for row in top_by_average(spark.table(args.table)).collect():
                print(f"{row.student_id}\t{row.student_name}\t{row.avg_score}")
        elif args.job == "warehouse-reports":
            from tablelens.plans.warehouse import run_all_reports

            rows = run_all_reports(spark, args.data_dir, args.database, args.dst).collect()
            for row in rows:
                print(f"{row.report}: {row.error or f'{row.n_rows} rows'}")
            return int(any(row.error for row in rows))
    except Exception as exc:
        print(f"{args.job} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
