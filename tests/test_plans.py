"""Physical-plan properties of the batch jobs: no pair explosion, no Python, pruning."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from weftlog.plans import as_is, chat, enrichment, payments, quality, settlements, stats

JOBS = [
    enrichment.window_left_join, enrichment.window_left_join_first_only, enrichment.window_cogroup,
    enrichment.pair_with_timeout, enrichment.player_day_summary, enrichment.partner_count_histogram,
    enrichment.stats_without_settlement, enrichment.enrich_settlements_as_is,
    payments.reconcile, payments.pair_orders_transactions, payments.duplicate_transactions,
    settlements.settlement_field_profile, settlements.top_players_by_day, settlements.late_settlements,
    chat.running_sum, chat.top_words, quality.validation_report, quality.dedupe_log_lines,
    as_is.reconcile_logs_as_is, enrichment.stats_delay_quantiles, stats.stats_quarantine_report,
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_product_and_no_python(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(chat.word_count(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<value:string>" in plan
    plan = _plan(settlements.event_time_windows(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<log_id:bigint,received_at:timestamp,value:string>" in plan


def test_only_the_sketch_uses_python(spark, data_root):
    plan = _plan(chat.approx_top_words(spark, os.path.join(data_root, "sf0.001")))
    assert "MapInPandas" in plan


def test_as_is_enrichment_shuffles_lines_not_field_arrays(spark, data_root):
    df = enrichment.enrich_settlements_as_is(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join Inner") < plan.index("array_join")  # fields are joined to text below the joins
