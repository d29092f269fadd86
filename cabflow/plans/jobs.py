"""Layer jobs and the monthly refresh.

Each stage reads one month (partition-pruned), transforms it with built-in
expressions and replaces that month's partition of its target, so a rerun
is idempotent and other months are untouched.  Stages share data only
through the stored tables.  Every stage returns a ``StageResult``; the
refresh records them in the lake's stage-run log.
"""

from __future__ import annotations

import datetime as dt
import threading
from concurrent.futures import Future, ThreadPoolExecutor
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.schema import (
    align_to_schema,
    lowercase_columns,
    stamp_load_time,
    stamp_partition,
)
from cabflow.plans.lake import BRONZE, SILVER, Lake, gold_stage
from cabflow.plans.registry import Dataset, get_mart, get_rule
from cabflow.sources.files import scan_period
from cabflow.sources.landings import DELIVERED, Landing, read_landing
from cabflow.sources.tables import (
    LayerTable,
    append_rows,
    filter_partition,
    overwrite_table,
    prepare_overwrite,
    prepare_partition,
    replace_partition,
    scan_table_optional,
    table_schema,
)

WRITTEN, SKIPPED, FAILED = "success", "skipped", "failed"

#: Months that a replay refines and publishes at the same time.
MONTHS_AT_ONCE = 4

#: Where landed rows come from: the raw table of each landing id, or a function that reads a landing.
Sources = Mapping[int, str] | Callable[[Landing], DataFrame | None]


@dataclass(frozen=True)
class StageResult:
    dataset: str
    stage: str
    partition: tuple[tuple[str, str], ...]
    landing_id: int | None
    status: str
    rows: int | None = None
    message: str | None = None
    started_at: dt.datetime | None = None
    ended_at: dt.datetime | None = None

    @property
    def ano(self) -> str | None:
        return dict(self.partition).get("ano")

    @property
    def mes(self) -> str | None:
        return dict(self.partition).get("mes")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _result(dataset, stage, partition, landing_id, status, rows=None, message=None, started=None):
    return StageResult(dataset, stage, tuple(sorted(partition.items())), landing_id, status, rows,
                       message, started, _now())


def bronze_frame(
    spark: SparkSession, raw: DataFrame, table: LayerTable, partition: Mapping[str, str],
    at: dt.datetime | None = None,
) -> DataFrame:
    """Raw rows shaped for bronze: lower-cased, cast to bronze's types, stamped."""
    df = lowercase_columns(raw)
    df = align_to_schema(df, table_schema(spark, table))
    return stamp_partition(stamp_load_time(df, at), partition)


def _replace(spark: SparkSession, df: DataFrame, table: LayerTable, partition: Mapping[str, str]) -> int:
    """Replace one partition, or every row when no partition is given; returns rows written."""
    return replace_partition(spark, df, table, partition) if partition else overwrite_table(spark, df, table)


def load_bronze(
    spark: SparkSession, raw: DataFrame | None, table: LayerTable, partition: Mapping[str, str],
    dataset: str = "", landing_id: int | None = None, at: dt.datetime | None = None,
) -> StageResult:
    """Load one landed file into bronze, replacing its month (or the whole table
    when no partition is given).  A missing file is skipped and bronze is untouched."""
    started = _now()
    if raw is None:
        return _result(dataset, BRONZE, partition, landing_id, SKIPPED,
                       message="input not found; bronze left as it was", started=started)
    df = bronze_frame(spark, raw, table, partition, at)
    return _result(dataset, BRONZE, partition, landing_id, WRITTEN, _replace(spark, df, table, partition),
                   started=started)


def refine_silver(
    spark: SparkSession, bronze: LayerTable, silver: LayerTable, rule: str,
    partition: Mapping[str, str], dataset: str = "", landing_id: int | None = None,
) -> StageResult:
    """Clean one bronze month (or, without a partition, all of bronze) into silver.

    An empty result clears what it replaces."""
    transform = get_rule(rule)
    started = _now()
    source = scan_table_optional(spark, bronze)
    if source is None:
        return _result(dataset, SILVER, partition, landing_id, SKIPPED,
                       message="bronze table not found", started=started)
    rows = _replace(spark, transform(filter_partition(source, partition)), silver, partition)
    return _result(dataset, SILVER, partition, landing_id, WRITTEN, rows, started=started)


def publish_gold(
    spark: SparkSession, silver: LayerTable, gold: LayerTable, mart: str,
    partition: Mapping[str, str], dataset: str = "", landing_id: int | None = None,
) -> StageResult:
    """Aggregate one silver month (or, without a partition, all of silver) into a gold mart."""
    build = get_mart(mart)
    started = _now()
    source = scan_table_optional(spark, silver)
    if source is None:
        return _result(dataset, gold_stage(mart), partition, landing_id, SKIPPED,
                       message="silver table not found", started=started)
    rows = _replace(spark, build(filter_partition(source, partition)), gold, partition)
    return _result(dataset, gold_stage(mart), partition, landing_id, WRITTEN, rows, started=started)


def stages_of(dataset: Dataset) -> tuple[str, ...]:
    """The stages of a dataset in layer order."""
    return (BRONZE, SILVER, *(gold_stage(m) for m in dataset.marts))


def run_stage(
    spark: SparkSession, lake: Lake, dataset: Dataset, stage: str, landing: Landing,
    sources: Sources, at: dt.datetime | None = None,
) -> StageResult:
    """Run one named stage of a dataset for one landing's month."""
    part = {k: getattr(landing, k) for k in dataset.partition_keys}
    keys = dataset.partition_keys
    if stage == BRONZE:
        raw = None
        if landing.status == DELIVERED:
            raw = sources(landing) if callable(sources) else read_landing(spark, sources, landing.landing_id)
        return load_bronze(spark, raw, lake.bronze(dataset.name, keys), part, dataset.name,
                           landing.landing_id, at)
    if stage == SILVER:
        return refine_silver(spark, lake.bronze(dataset.name, keys), lake.silver(dataset.name, keys),
                             dataset.rule, part, dataset.name, landing.landing_id)
    for mart in dataset.marts:
        if stage == gold_stage(mart):
            return publish_gold(spark, lake.silver(dataset.name, keys),
                                lake.gold(dataset.name, mart, keys), mart, part, dataset.name,
                                landing.landing_id)
    raise ValueError(f"unknown stage {stage!r} for dataset {dataset.name!r}")


def refresh_period(
    spark: SparkSession, lake: Lake, dataset: Dataset, landing: Landing | None,
    partition: Mapping[str, str], sources: Sources, at: dt.datetime | None = None,
    stages: Sequence[str] | None = None,
) -> list[StageResult]:
    """Bring one month through bronze, silver and every mart, in layer order.

    With no delivered landing, or a withdrawn one, every stage is skipped and no
    table changes.  The stages are logged together at the end, also if one fails; its result
    then holds the message, and the error is raised.
    """
    return _begin_refresh(spark, lake, dataset, landing, partition, sources, at, stages)()


def _begin_refresh(spark, lake, dataset, landing, partition, sources, at=None, stages=None) -> Callable[[], list[StageResult]]:
    """Run the first layer of a refresh; the returned function runs the others and logs them all.

    If the first layer fails, that is logged and raised at once.
    """
    stages = tuple(stages or stages_of(dataset))
    withdrawn = landing is not None and landing.landing_id in withdrawn_landings(spark, lake)
    if landing is None or landing.status != DELIVERED or withdrawn:
        landing_id = landing.landing_id if landing else None
        results = [
            _result(dataset.name, s, dict(partition), landing_id, SKIPPED,
                    message="landing was withdrawn" if withdrawn else "no delivered landing", started=_now())
            for s in stages
        ]

        def skip() -> list[StageResult]:
            record_runs(spark, lake, results)
            return results

        return skip
    first, *others = _layers(stages)

    def run(layer: Sequence[str]) -> list[tuple[StageResult, Exception | None]]:
        # Marts of one month read the same silver partition and write
        # different tables, so their Spark jobs run side by side.
        with ThreadPoolExecutor(max_workers=len(layer)) as pool:
            return list(pool.map(lambda s: _attempt(spark, lake, dataset, s, landing, sources, at), layer))

    ended = run(first)
    if any(error for _, error in ended):
        _log_and_raise(spark, lake, ended)

    def finish() -> list[StageResult]:
        for layer in others:
            ended.extend(run(layer))
            if any(error for _, error in ended):
                break
        _log_and_raise(spark, lake, ended)
        return [result for result, _ in ended]

    return finish


def refresh_from_files(
    spark: SparkSession, lake: Lake, dataset: Dataset, landed: str, partition: Mapping[str, str],
    at: dt.datetime | None = None,
) -> list[StageResult]:
    """Bring one month's landed file, ``<landed>/<dataset>/ano=YYYY/mes=MM/data.parquet``, through all layers.

    If no file has landed there, every stage is skipped and no table changes.
    """
    raw = scan_period(spark, landed, dataset.name, dict(partition))
    landing = None if raw is None else Landing(None, dataset.name, partition["ano"], partition["mes"], None, DELIVERED)
    return refresh_period(spark, lake, dataset, landing, partition, lambda _: raw, at)


def rebuild_layers(spark: SparkSession, lake: Lake, dataset: Dataset) -> list[StageResult]:
    """Refine all of bronze with the dataset's rule and rebuild every mart from the result.

    All tables are built first and then switched one after the other, so a
    failure while building leaves every old table in place.
    """
    keys, bronze = dataset.partition_keys, scan_table_optional(spark, lake.bronze(dataset.name, dataset.partition_keys))
    if bronze is None:
        return [_result(dataset.name, s, {}, None, SKIPPED, message="bronze table not found", started=_now())
                for s in stages_of(dataset)[1:]]
    started = _now()
    silver = prepare_overwrite(spark, get_rule(dataset.rule)(bronze), lake.silver(dataset.name, keys))
    built = {SILVER: silver} | {
        gold_stage(m): prepare_overwrite(spark, get_mart(m)(silver.frame), lake.gold(dataset.name, m, keys)) for m in dataset.marts}
    results = []
    for stage, new in built.items():
        new.switch()
        results.append(_result(dataset.name, stage, {}, None, WRITTEN, new.rows, started=started))
    record_runs(spark, lake, results)
    return results


def withdrawn_landings(spark: SparkSession, lake: Lake) -> set[int]:
    """The ids of deliveries that were rolled back."""
    table = scan_table_optional(spark, lake.withdrawals())
    return {r.landing_id for r in table.collect()} if table is not None else set()


def withdraw_delivery(
    spark: SparkSession, lake: Lake, dataset: Dataset, landings: Sequence[Landing], sources: Sources,
    landing_id: int | None = None,
) -> list[StageResult]:
    """Bring a month back to the delivery before its current one, in every layer.

    By default the last landed delivery that replaced an earlier one is withdrawn.  Any
    other landing than a month's current one with one before it is refused.  All layers
    of the month are built before the first is switched, and later refreshes skip the
    withdrawn landing.
    """
    gone, by_month = withdrawn_landings(spark, lake), {}
    for landing in landings:
        if landing.dataset == dataset.name and landing.status == DELIVERED and landing.landing_id not in gone:
            by_month.setdefault((landing.ano, landing.mes), []).append(landing)
    order = {l.landing_id: i for i, l in enumerate(landings)}
    pairs = {own[-1].landing_id: own[-2] for own in by_month.values() if len(own) > 1}
    chosen = max(pairs, key=order.get, default=None) if landing_id is None else landing_id
    if chosen not in pairs:
        raise ValueError(f"landing {chosen} is not a current delivery that replaced an earlier one")
    before, keys, started = pairs[chosen], dataset.partition_keys, _now()
    raw, part = sources(before) if callable(sources) else read_landing(spark, sources, before.landing_id), before.partition
    bronze, silver = lake.bronze(dataset.name, keys), lake.silver(dataset.name, keys)
    built = {BRONZE: prepare_partition(spark, bronze_frame(spark, raw, bronze, part), bronze, part)}
    built[SILVER] = prepare_partition(spark, get_rule(dataset.rule)(built[BRONZE].frame), silver, part)
    for mart in dataset.marts:
        built[gold_stage(mart)] = prepare_partition(
            spark, get_mart(mart)(built[SILVER].frame), lake.gold(dataset.name, mart, keys), part)
    for new in built.values():
        new.switch()
    append_rows(spark, spark.createDataFrame([(chosen, _now())], "landing_id bigint, withdrawn_at timestamp"), lake.withdrawals())
    results = [_result(dataset.name, s, part, before.landing_id, WRITTEN, new.rows, started=started) for s, new in built.items()]
    record_runs(spark, lake, results)
    return results


def _attempt(spark, lake, dataset, stage, landing, sources, at) -> tuple[StageResult, Exception | None]:
    """Run a stage; a failure becomes a result with the error beside it."""
    started = _now()
    try:
        return run_stage(spark, lake, dataset, stage, landing, sources, at), None
    except Exception as error:
        return _result(dataset.name, stage, landing.partition, landing.landing_id, FAILED,
                       message=str(error), started=started), error


def _log_and_raise(spark, lake, ended: Sequence[tuple[StageResult, Exception | None]]) -> None:
    record_runs(spark, lake, [result for result, _ in ended])
    for _, error in ended:
        if error is not None:
            raise error


def _layers(stages: Sequence[str]) -> list[list[str]]:
    """Stages grouped into layers that must run in order; golds form one layer."""
    groups: list[list[str]] = []
    for s in stages:
        if s.startswith("gold_") and groups and groups[-1][0].startswith("gold_"):
            groups[-1].append(s)
        else:
            groups.append([s])
    return groups


LOG_SCHEMA = pa.schema([
    ("dataset", pa.string()), ("stage", pa.string()), ("ano", pa.string()), ("mes", pa.string()), ("landing_id", pa.int64()),
    ("started_at", pa.timestamp("us", "UTC")), ("ended_at", pa.timestamp("us", "UTC")), ("status", pa.string()),
    ("rows", pa.int64()), ("message", pa.string()),
])
_logging = threading.Lock()


def record_runs(spark: SparkSession, lake: Lake, results: Iterable[StageResult]) -> None:
    """Append stage results to the lake's stage-run log."""
    rows = [{name: getattr(r, name) for name in LOG_SCHEMA.names} for r in results]
    if not rows:
        return
    # An Arrow table needs no Python worker, whose start can take longer than the write.
    with _logging:
        append_rows(spark, spark.createDataFrame(pa.Table.from_pylist(rows, LOG_SCHEMA)).coalesce(1), lake.stage_log())


def replay_landings(
    spark: SparkSession, lake: Lake, dataset: Dataset, landings: Sequence[Landing],
    sources: Sources, at: dt.datetime | None = None,
) -> list[StageResult]:
    """Process every landing in landed order through all layers (a backfill).

    A missing landing is skipped; a later delivery of a month replaces the
    earlier one in every layer.  Bronze takes one landing after the other, as its
    columns depend on their order.  Meanwhile the months already there go through
    the later layers side by side.  After a failure no further landing is begun.
    """
    refreshes: list[Future] = []
    latest: dict[tuple, Future] = {}
    with ThreadPoolExecutor(max_workers=MONTHS_AT_ONCE) as pool:
        for landing in landings:
            if landing.dataset != dataset.name:
                continue
            part = {k: getattr(landing, k) for k in dataset.partition_keys}
            month = tuple(part.values())
            for refresh in refreshes:
                if refresh.done() or refresh is latest.get(month):
                    refresh.result()
            latest[month] = pool.submit(_begin_refresh(spark, lake, dataset, landing, part, sources, at))
            refreshes.append(latest[month])
    return [result for refresh in refreshes for result in refresh.result()]


def layer_counts(spark: SparkSession, lake: Lake, dataset: Dataset, mart: str = "monthly_revenue") -> DataFrame:
    """Per month: bronze rows, silver rows, rejected rows and the mart's trip count."""
    keys = list(dataset.partition_keys)
    bronze = scan_table_optional(spark, lake.bronze(dataset.name))
    silver = scan_table_optional(spark, lake.silver(dataset.name))
    gold = scan_table_optional(spark, lake.gold(dataset.name, mart))
    b = bronze.groupBy(*keys).agg(F.count(F.lit(1)).alias("bronze_rows"))
    s = silver.groupBy(*keys).agg(F.count(F.lit(1)).alias("silver_rows"))
    g = gold.groupBy(*keys).agg(F.sum("total_trips").alias("gold_trips"))
    out = b.join(s, keys, "left").join(g, keys, "left")
    return out.select(
        *keys,
        "bronze_rows",
        F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
        (F.col("bronze_rows") - F.coalesce("silver_rows", F.lit(0))).cast("bigint").alias("rejected_rows"),
        F.coalesce("gold_trips", F.lit(0)).cast("bigint").alias("gold_trips"),
    )


def resume_pending(
    spark: SparkSession, lake: Lake, dataset: Dataset, pending: DataFrame,
    landings: Sequence[Landing], sources: Sources, at: dt.datetime | None = None,
) -> list[StageResult]:
    """Run exactly the pending stages, month by month in layer order.

    ``pending`` has one row per (dataset, ano, mes, stage, landing_id) still
    to run; it is manifest-sized (months times stages).  Completed
    partitions are not rewritten.  Every run is recorded in the stage log.
    """
    by_id = {l.landing_id: l for l in landings}
    order = {s: i for i, s in enumerate(stages_of(dataset))}
    todo = sorted(
        (r for r in pending.where(F.col("dataset") == dataset.name).collect()),
        key=lambda r: (r.ano, r.mes, order.get(r.stage, len(order))),
    )
    results = []
    for row in todo:
        ended = _attempt(spark, lake, dataset, row.stage, by_id[row.landing_id], sources, at)
        _log_and_raise(spark, lake, [ended])
        results.append(ended[0])
    return results
