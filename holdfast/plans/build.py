"""Run full, partial or resumed warehouse builds, with optional quality gates between layers."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import astuple, dataclass, replace
from enum import StrEnum
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models.publish import build_mart
from holdfast.models.specs import MART_NAMES, MODELS, STAGING
from holdfast.operators.totals import union_all
from holdfast.params import DEFAULT_PARAMS, Params
from holdfast.quality.checks import check_table
from holdfast.session import pinned, create_small_df
from holdfast.sources.extract import SOURCES
from holdfast.warehouse import Source, Warehouse

log = logging.getLogger(__name__)

# The models that depend on each of the two interval merges.
_CUSTOMER_MERGE_MODELS = (
    "customer_periods",
    "dim_customer",
    "cohort_retention",
    "active_users_daily",
)
_SUBSCRIPTION_MERGE_MODELS = (
    "subscription_periods",
    "dim_subscription",
    "active_users_daily",
)


class QualityGate(StrEnum):
    """Which check failures block downstream nodes: all, or only those after the staging layer."""

    STRICT = "strict"
    LENIENT = "lenient"

    def blocks(self, node: str) -> bool:
        return self is QualityGate.STRICT or (
            node in MODELS and MODELS[node].layer != STAGING
        )


@dataclass(frozen=True)
class NodeResult:
    """The build result for one source or model.

    ``action`` is 'read', 'published', 'built', 'kept' or 'skipped'. ``status`` is 'passed',
    'warned', 'failed', 'skipped' or, in a build without a quality gate, 'unchecked'.
    """

    name: str
    action: str
    status: str
    row_count: int | None = None
    failed_checks: int | None = None


@dataclass(frozen=True)
class BuildReport:
    """The results of a build's nodes, in dependency order."""

    nodes: list[NodeResult]

    @property
    def failed(self) -> bool:
        """Whether any node failed. Warnings alone don't fail the build."""
        return any(node.status == "failed" for node in self.nodes)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per ``node``."""
        return create_small_df(
            spark,
            map(astuple, self.nodes),
            "node string, action string, status string, row_count bigint, failed_checks bigint",
        )


def build_warehouse(
    warehouse: Warehouse,
    selected_models: Collection[str] = tuple(MODELS),
    *,
    resume: bool = False,
    gate: QualityGate | None = None,
) -> BuildReport:
    """Publish the selected views and write the selected marts, in dependency order.

    Unselected marts are left unchanged and reused if they are up to date. With ``resume``, so are
    selected marts that are already complete for this extract and these parameters. With a ``gate``,
    each source and model is validated before its dependents start, and everything downstream of a
    blocking failure is skipped. Independent branches run concurrently.
    """
    if unknown_models := sorted(set(selected_models) - set(MODELS)):
        raise ValueError(f"unknown models: {', '.join(unknown_models)}")
    log.info("building into %s", warehouse.store.root)
    node_names = [
        *(SOURCES if gate else ()),
        *(name for name in MODELS if name in selected_models),
    ]
    pending = {
        name for name in selected_models if not (resume and warehouse.is_stored(name))
    }

    def is_merge_reused(consumers: Sequence[str]) -> bool:
        """Return whether a merge would be computed more than once. Checks count as another read."""
        return len(pending.intersection(consumers)) + (gate is not None) > 1

    get_shared_warehouse = cache(warehouse.sharing_subscription_periods)

    def run_node(
        name: str, upstream_futures: Sequence[Future[NodeResult]]
    ) -> NodeResult:
        if any(future.result().status == "failed" for future in upstream_futures):
            return NodeResult(name, "skipped", "skipped")
        uses_shared_merge = name in _SUBSCRIPTION_MERGE_MODELS and is_merge_reused(
            _SUBSCRIPTION_MERGE_MODELS
        )
        node_warehouse = get_shared_warehouse() if uses_shared_merge else warehouse
        return _validate_node(
            node_warehouse,
            name,
            _build_node(node_warehouse, name, name in pending),
            gate,
        )

    futures: dict[str, Future[NodeResult]] = {}
    with (
        pinned(
            *([warehouse.periods] if is_merge_reused(_CUSTOMER_MERGE_MODELS) else [])
        ),
        ThreadPoolExecutor(max_workers=len(SOURCES) + len(MODELS)) as pool,
    ):
        for name in node_names:
            upstream_futures = [
                futures[ancestor]
                for ancestor in _get_ancestors(name)
                if ancestor in futures
            ]
            thread_target = inheritable_thread_target(warehouse.spark)(run_node)
            futures[name] = pool.submit(thread_target, name, upstream_futures)
        report = BuildReport([node_future.result() for node_future in futures.values()])
    if report.failed:
        log.error("the %s build failed its checks; later models were skipped", gate)
    return report


def build_marts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Rebuild all five views and five marts without checks, and list them with their row counts."""
    rows = []
    for node in build_warehouse(Warehouse(spark, source, params, target)).nodes:
        model = MODELS[node.name]
        rows.append(
            (
                node.name,
                model.layer,
                "table" if model.is_mart else "view",
                node.row_count,
            )
        )
    schema = "model string, layer string, stored_as string, row_count bigint"
    return create_small_df(spark, rows, schema)


def build_gated(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    params: Params = DEFAULT_PARAMS,
    gates: Sequence[QualityGate] = tuple(QualityGate),
) -> DataFrame:
    """Run one build per quality gate, and return the status of every node in each."""
    return union_all(
        build_warehouse(Warehouse(spark, source, params, target), gate=gate)
        .to_frame(spark)
        .select(
            F.lit(gate.value).alias("mode"),
            "node",
            "status",
            "failed_checks",
            "row_count",
        )
        for gate in gates
    )


def resume_build(
    spark: SparkSession, source: str, target: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Resume an interrupted build. Complete marts are reported as 'kept', the rest as 'built'."""
    report = build_warehouse(
        Warehouse(spark, source, params, target), MART_NAMES, resume=True
    )
    return report.to_frame(spark).select(
        F.col("node").alias("model"), "action", "row_count"
    )


def rebuild(
    warehouse: Warehouse, selected_models: Collection[str], **overrides: object
) -> Warehouse:
    """Rebuild only the selected models with parameter overrides, and return their warehouse."""
    updated_warehouse = warehouse.changed(params=replace(warehouse.params, **overrides))
    build_warehouse(updated_warehouse, selected_models)
    return updated_warehouse


def rebuild_daily_window_60(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Rebuild a warehouse's daily mart with a 60-day active window, and return that mart."""
    warehouse = Warehouse.of(spark, source, params, target)
    name = "active_users_daily"
    ensure_built(warehouse, [mart for mart in MART_NAMES if mart != name])
    return rebuild(warehouse, [name], active_window_days=60).table(name)


def build_missing_marts(warehouse: Warehouse, marts: Collection[str]) -> None:
    """Build any of the given marts that don't exist in the target yet."""
    build_warehouse(
        warehouse, [name for name in marts if not warehouse.store.current(name)]
    )


def ensure_built(
    warehouse: Warehouse, marts: Collection[str] = MART_NAMES
) -> Warehouse:
    """Register existing marts and build missing ones, without overwriting any.

    Raises ``MissingTableError`` and writes nothing if an existing mart was built from a different
    extract or with different parameters.
    """
    existing_marts = [name for name in marts if warehouse.store.current(name)]
    warehouse.require_stored(*existing_marts)
    for name in existing_marts:
        warehouse.register(name)
    build_missing_marts(warehouse, marts)
    return warehouse


def _get_ancestors(name: str) -> set[str]:
    parents = MODELS[name].parents if name in MODELS else ()
    return set(parents).union(*map(_get_ancestors, parents))


def _build_node(warehouse: Warehouse, name: str, is_pending: bool) -> str:
    if name in SOURCES:
        return "read"
    if not MODELS[name].is_mart:
        warehouse.publish(name)
        return "published"
    if not is_pending:
        warehouse.register(name)
        return "kept"
    build_mart(warehouse, name)
    return "built"


def _validate_node(
    warehouse: Warehouse, name: str, action: str, gate: QualityGate | None
) -> NodeResult:
    if gate is None:
        return NodeResult(name, action, "unchecked", warehouse.table(name).count())
    result = check_table(warehouse.table, name)
    status = (
        "passed"
        if not result.failed_checks
        else "failed" if gate.blocks(name) else "warned"
    )
    return NodeResult(name, action, status, result.row_count, len(result.failed_checks))
