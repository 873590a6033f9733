"""Command line for the jobs that read and write storage locations.

    python -m recordflow word-count-files INPUT OUTPUT
    python -m recordflow order-enrichment-files ORDERS CUSTOMERS OUTPUT --rejects REJECTS

The session comes from `SparkSession.builder.getOrCreate()`, so master, memory and
`spark.checkpoint.dir` are set the usual way (spark-defaults or PYSPARK_SUBMIT_ARGS).
Each job prints the number of rows it wrote.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="recordflow", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="job", required=True)

    j = sub.add_parser("word-count-files", help="word TAB count lines of the text files at INPUT")
    j.add_argument("input")
    j.add_argument("output")

    j = sub.add_parser("order-enrichment-files", help="orders enriched with customer fields, as report lines")
    j.add_argument("orders")
    j.add_argument("customers")
    j.add_argument("output")
    j.add_argument("--rejects")
    j.add_argument("--strict", action="store_true", help="fail on the first malformed line")

    j = sub.add_parser("user-city-files", help="users with their city names from a mixed input")
    j.add_argument("input")
    j.add_argument("output")
    j.add_argument("--rejects")

    j = sub.add_parser("pair-sort-files", help="key TAB value lines sorted by key then value")
    j.add_argument("input")
    j.add_argument("output")
    j.add_argument("--rejects")
    j.add_argument("--strict", action="store_true", help="fail on a two-field line with a bad integer")

    for name, text in (("integer-sort-files", "integers sorted ascending"),
                       ("integer-bucket-sort-files", "integers sorted into fixed value ranges")):
        j = sub.add_parser(name, help=text)
        j.add_argument("input")
        j.add_argument("output")
        j.add_argument("--rejects")

    j = sub.add_parser("compact-cells", help="keep only the visible version of each cell")
    j.add_argument("input")
    j.add_argument("output")

    for name, text in (("put-cells", "apply the puts of a request log"),
                       ("delete-cells", "apply the deletes of a request log"),
                       ("apply-ops", "replay a whole request log in order")):
        j = sub.add_parser(name, help=text)
        j.add_argument("cells")
        j.add_argument("ops")
        j.add_argument("output")

    j = sub.add_parser("copy-columns", help="copy visible columns of a source cell table into a target")
    j.add_argument("source")
    j.add_argument("target")
    j.add_argument("output")
    j.add_argument("--column", action="append", required=True, help="family:qualifier (repeatable)")
    return p


def run(args: argparse.Namespace, spark: SparkSession):
    from recordflow.plans import cell_jobs, order_jobs, roster_jobs, sort_jobs, text_jobs

    if args.job == "word-count-files":
        return text_jobs.word_count_files(spark, args.input, args.output)
    if args.job == "order-enrichment-files":
        return order_jobs.order_enrichment_files(
            spark, args.orders, args.customers, args.output, rejects=args.rejects,
            on_error="fail" if args.strict else "drop",
        )
    if args.job == "user-city-files":
        return roster_jobs.user_city_files(spark, args.input, args.output, rejects=args.rejects)
    if args.job == "pair-sort-files":
        return sort_jobs.pair_sort_files(
            spark, args.input, args.output, on_error="fail" if args.strict else "drop", rejects=args.rejects
        )
    if args.job == "integer-sort-files":
        return sort_jobs.integer_sort_files(spark, args.input, args.output, rejects=args.rejects)
    if args.job == "integer-bucket-sort-files":
        return sort_jobs.integer_bucket_sort_files(spark, args.input, args.output, rejects=args.rejects)
    if args.job == "compact-cells":
        return cell_jobs.compact_cells(spark, args.input, args.output)
    if args.job == "put-cells":
        return cell_jobs.put_cells_job(spark, args.cells, args.ops, args.output)
    if args.job == "delete-cells":
        return cell_jobs.delete_cells_job(spark, args.cells, args.ops, args.output)
    if args.job == "apply-ops":
        return cell_jobs.apply_ops_job(spark, args.cells, args.ops, args.output)
    if args.job == "copy-columns":
        columns = [tuple(c.split(":", 1)) for c in args.column]
        return cell_jobs.copy_columns_job(spark, args.source, args.target, columns, args.output)
    raise ValueError(args.job)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"recordflow {args.job}").getOrCreate()
    result = run(args, spark)
    print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
