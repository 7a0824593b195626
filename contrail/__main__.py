"""Command-line entry point: run a job with explicit input and output locations.

    python -m contrail summary-report --lines LANDED --report REPORT_TABLE
    python -m contrail delay-report --lines LANDED --report REPORT_TABLE [--intended]
    python -m contrail delay-report --ingested INGEST_TABLE --report REPORT_TABLE   (reuse an ingest)
    python -m contrail ingest --lines LANDED --out INGEST_TABLE [--strict]
    python -m contrail classify --lines LANDED --work FOLDER
    python -m contrail score --flights FLIGHT_LEGS --scheduled SCHEDULED --model FOLDER --out PREDICTIONS
    python -m contrail score --model FOLDER --scheduled SCHEDULED --out PREDICTIONS   (reuse a model)
    python -m contrail stream-stats --statistic flights_by_origin --landing DIR --changes TABLE --checkpoint DIR
    python -m contrail stream-ingest --landing DIR --out INGEST_TABLE --checkpoint DIR
    python -m contrail stream-score --model FOLDER --landing DIR --out PREDICTIONS --checkpoint DIR

Streaming jobs drain what has landed and stop, or with ``--every "1 minute"`` keep running.

LANDED is either a Parquet table of landed lines (source_file, line_no, value) or, with
``--text``, a folder of raw CSV files. Every job runs on the session that ``spark-submit`` provides.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from contrail.plans import ingest_jobs, model_queries, reports
from contrail.plans.delay_model import DelayModel
from contrail.session import build_session, run_folder
from contrail.sources import ingest, landed
from contrail.streaming import ingest as stream_ingest
from contrail.streaming import running, scoring


def _lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.text:
        return landed.read_landed_files(spark, args.lines)
    return spark.read.parquet(args.lines)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job; a session passed in is used and left running, otherwise one is made and stopped."""
    parser = argparse.ArgumentParser(prog="contrail", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    jobs = parser.add_subparsers(dest="job", required=True)

    def with_lines(p: argparse.ArgumentParser, required: bool = True) -> argparse.ArgumentParser:
        p.add_argument("--lines", required=required, help="landed lines: a Parquet lines table, or a CSV folder with --text")
        p.add_argument("--text", action="store_true", help="read --lines as raw CSV text files")
        return p

    for name in ("summary-report", "delay-report"):
        p = with_lines(jobs.add_parser(name), required=False)
        p.add_argument("--ingested", help="an ingest table written earlier, used instead of --lines")
        p.add_argument("--report", required=True, help="report table to append to")
        p.add_argument("--intended", action="store_true", help="use the headings' meaning for the changed sections")
        p.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="report table format")
        p.add_argument("--work", help="folder for this run's ingest table (default: under spark.checkpoint.dir)")
    p = with_lines(jobs.add_parser("ingest"))
    p.add_argument("--out", required=True, help="ingest table to write (typed flights and quarantine)")
    p.add_argument("--strict", action="store_true", help="fail, writing nothing, on any malformed line")
    p = with_lines(jobs.add_parser("classify"))
    p.add_argument("--work", required=True, help="folder for the ingest table and the trained model")
    p = jobs.add_parser("score")
    p.add_argument("--flights", help="Parquet table of past flights to train on; without it --model is loaded")
    p.add_argument("--scheduled", required=True, help="Parquet table of scheduled flights to score")
    p.add_argument("--model", required=True, help="model folder: written after training, or read when --flights is absent")
    p.add_argument("--out", required=True, help="predictions table to write")
    p = jobs.add_parser("stream-stats")
    p.add_argument("--statistic", required=True, choices=sorted(running.RUNNING_STATISTICS))
    p.add_argument("--landing", required=True, help="folder where flight row files land")
    p.add_argument("--changes", required=True, help="change table the statistic appends to")
    p.add_argument("--checkpoint", required=True, help="checkpoint folder of the query")
    p.add_argument("--every", help="trigger interval; without it the job drains and stops")
    p.add_argument("--max-files", type=int, help="most files in one micro-batch (default: no limit)")
    p = jobs.add_parser("stream-ingest")
    p.add_argument("--landing", required=True, help="folder where landed line files arrive")
    p.add_argument("--out", required=True, help="ingest table the stream writes")
    p.add_argument("--checkpoint", required=True, help="checkpoint folder of the query")
    p.add_argument("--every", help="trigger interval; without it the job drains and stops")
    p.add_argument("--max-files", type=int, help="most files in one micro-batch (default: no limit)")
    p = jobs.add_parser("stream-score")
    p.add_argument("--model", required=True, help="folder of a model saved by the score job")
    p.add_argument("--landing", required=True, help="folder where scheduled-flight files land")
    p.add_argument("--out", required=True, help="predictions table the stream writes")
    p.add_argument("--checkpoint", required=True, help="checkpoint folder of the query")
    p.add_argument("--every", help="trigger interval; without it the job drains and stops")
    p.add_argument("--max-files", type=int, help="most files in one micro-batch (default: no limit)")
    args = parser.parse_args(argv)

    owned = spark is None
    spark = spark or build_session()
    if args.job in ("summary-report", "delay-report"):
        report = args.job.replace("-", "_") + ("_intended" if args.intended else "")
        if args.ingested:
            flights = ingest.read_ingested_flights(spark, args.ingested)
            rows = reports.append_flight_report(flights, args.report, report, args.intended, args.format)
        elif args.lines:
            work = args.work or run_folder(spark, report)
            rows = reports.run_report(spark, _lines(spark, args), args.report, report, args.intended, work, args.format)
        else:
            parser.error("give --lines or --ingested")
        rows.show(rows.count(), truncate=False)
    elif args.job == "ingest":
        if args.strict:
            ingest_jobs.run_strict_ingest_job(spark, _lines(spark, args), args.out)
        else:
            ingest.write_ingest(_lines(spark, args), args.out)
    elif args.job == "classify":
        model_queries.run_delay_classifier(spark, _lines(spark, args), args.work).show(truncate=False)
    elif args.job == "score":
        if args.flights:
            model = model_queries.train_scoring_model(spark, spark.read.parquet(args.flights), args.model)
        else:
            model = DelayModel.load(args.model)
        model_queries.run_scoring(model, spark.read.parquet(args.scheduled), args.out)
    elif args.job == "stream-stats":
        running.start_running_statistic(
            spark, args.statistic, args.landing, args.changes, args.checkpoint, args.max_files, args.every
        ).awaitTermination()
    elif args.job == "stream-ingest":
        stream_ingest.start_ingest_stream(spark, args.landing, args.out, args.checkpoint, args.max_files, args.every).awaitTermination()
    elif args.job == "stream-score":
        model = DelayModel.load(args.model)
        scoring.start_scoring_stream(spark, model, args.landing, args.out, args.checkpoint, args.max_files, args.every).awaitTermination()
    if owned:
        spark.stop()


if __name__ == "__main__":
    main()
