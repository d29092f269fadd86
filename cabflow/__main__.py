"""Jobs for a scheduler, each in a process of its own.

``python -m cabflow refresh --landed /landed --lake /lake/root --dataset yellow --month 2023-04``
brings a month's landed file through all layers.  ``python -m cabflow maintain --lake /lake/root``
merges small files.  With ``spark-submit``, pass this file and the same arguments.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cabflow.plans.jobs import refresh_from_files
from cabflow.plans.lake import Lake
from cabflow.plans.pipeline import layer_tables
from cabflow.plans.registry import CARD_SLIPS, YELLOW
from cabflow.plans.upkeep import maintain
from cabflow.session import pin_utc

DATASETS = {d.name: d for d in (YELLOW, CARD_SLIPS)}


def _month(text: str) -> dict[str, str]:
    year, _, month = text.partition("-")
    if not (year.isdigit() and len(year) == 4 and month.isdigit() and 1 <= int(month) <= 12):
        raise argparse.ArgumentTypeError(f"{text!r} is not a month like 2023-04")
    return {"ano": year, "mes": f"{int(month):02d}"}


def arguments(given: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="cabflow")
    jobs = parser.add_subparsers(dest="job", required=True)
    refresh = jobs.add_parser("refresh", help="bring one month's landed file through all layers")
    refresh.add_argument("--landed", required=True, help="folder of <dataset>/ano=YYYY/mes=MM/data.parquet")
    refresh.add_argument("--dataset", choices=DATASETS, default=YELLOW.name)
    refresh.add_argument("--month", type=_month, required=True, help="like 2023-04")
    upkeep = jobs.add_parser("maintain", help="merge small files of every layer table")
    for job in (refresh, upkeep):
        job.add_argument("--lake", required=True, help="root folder of the layer tables")
    return parser.parse_args(given)


def run(spark: SparkSession, args: argparse.Namespace) -> list:
    """Run the job named by ``args`` and return what it reports, one entry per stage or table."""
    pin_utc(spark)
    lake = Lake.found(spark, args.lake)
    if args.job == "refresh":
        return refresh_from_files(spark, lake, DATASETS[args.dataset], args.landed, args.month)
    stored = {dataset for _, dataset in lake.stored(spark)}
    return maintain(spark, [t for name, d in DATASETS.items() if name in stored for t in layer_tables(lake, d).values()])


if __name__ == "__main__":
    for line in run(SparkSession.builder.appName("cabflow").getOrCreate(), arguments()):
        print(line)
