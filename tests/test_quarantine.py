"""Test quarantining bad source rows and building from the remaining valid rows."""

from holdfast import Extract, Warehouse
from holdfast.definitions import build_definition_sql
from holdfast.models.specs import MART_NAMES
from holdfast.plans import quarantine
from holdfast.sources.extract import SOURCES
from holdfast.sources.store import TableStore
from tests.support import assert_matches_sql, collect_rows, spell, write_extract


def test_all_quality_checks_pass_and_no_source_row_is_lost(spark, odd, tmp_path):
    target = str(tmp_path)
    nodes_df = quarantine.build_quarantined(spark, odd, target)
    assert_matches_sql(nodes_df, build_definition_sql("build_quarantined"), odd)
    assert collect_rows(nodes_df, "failed_checks") == [(0,)] * 13

    clean = Warehouse(
        spark, quarantine.get_clean_extract_path(spark, target), target=target
    )
    assert clean.is_stored(*MART_NAMES)
    for name in SOURCES:
        raw_df = Extract.read(spark, odd).table(name)
        quarantined_df = clean.store.read(quarantine.QUARANTINE_TABLE).filter(
            f"source = '{name}'"
        )
        assert_matches_sql(clean.table(name), build_definition_sql(f"kept_{name}"), odd)
        assert collect_rows(
            clean.table(name).union(quarantined_df.select(*raw_df.columns))
        ) == collect_rows(raw_df)


def test_quarantine_uses_first_matching_reason_and_is_idempotent(spark, tmp_path):
    source = write_extract(
        tmp_path / "raw",
        customers=[(1, ""), (2, None)],
        acq_orders=[(1, "A"), (1, None), (1, None), (2, "A"), (2, "A")],
        activity=[spell(1, 1, "01-01", "01-02"), spell(2, 2, "01-01", "01-02")] * 2
        + [spell(3, 3, "01-02", "01-01")],
    )
    store = TableStore(spark, str(tmp_path / "target"))
    for _ in range(2):
        clean_path = quarantine.quarantine_sources(Extract.read(spark, source), store)
    assert collect_rows(
        store.read(quarantine.QUARANTINE_TABLE), "source", "customer_id", "reason"
    ) == [
        *[("acq_orders", 1, "duplicate")] * 2,
        *[("acq_orders", 2, "orphan")] * 2,
        *[("activity", 2, "orphan")] * 2,
        ("activity", 3, "invalid"),
        ("customers", 2, "invalid"),
    ]
    assert collect_rows(Extract.read(spark, clean_path).acq_orders) == [(1, None)]
