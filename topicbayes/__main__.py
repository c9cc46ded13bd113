"""Command-line entry point for the line-file classifier.

    spark-submit topicbayes/__main__.py -x TRAIN_DOCS -y TRAIN_LABELS -xs TEST_DOCS \\
        [-ys GOLD_LABELS] [-o OUTPUT] [-stop STOP_FILE] [--keep-empty] [--categories A,B]

Each path may be a file or a folder of line files. At least one of ``-ys``
(prints the accuracy as a percentage) and ``-o`` (writes one label per line)
is required.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from topicbayes.plans.jobs import classify_files


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="topicbayes",
                                description="Train a Naive Bayes topic classifier on "
                                            "line files and classify test lines.")
    p.add_argument("-x", required=True, help="training documents, one per line")
    p.add_argument("-y", required=True, help="training label lines, aligned with -x")
    p.add_argument("-xs", required=True, help="test documents, one per line")
    p.add_argument("-ys", help="gold label lines for the test documents")
    p.add_argument("-o", help="output folder for the predicted labels")
    p.add_argument("-stop", help="stop list, one entry per line")
    p.add_argument("--keep-empty", action="store_true",
                   help="give token-less test lines their prior-only class")
    p.add_argument("--categories", help="comma-separated target categories")
    args = p.parse_args(argv)
    if args.ys is None and args.o is None:
        p.error("give -ys, -o or both")
    return args


def main(argv: list[str] | None = None) -> None:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("topicbayes").getOrCreate()
    cats = args.categories.split(",") if args.categories else None
    classify_files(spark, args.x, args.y, args.xs, gold=args.ys, output=args.o,
                   stopwords=args.stop, categories=cats, keep_empty=args.keep_empty)


if __name__ == "__main__":
    main()
