"""Physical plan shapes: shuffles where expected, no Python evaluation on hot paths, pruned scans."""

from __future__ import annotations

from tallyscope.plans import batches, lifecycle, words


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_counts_one_shuffle_with_partial_aggregation(spark, sf001):
    plan = plan_text(words.word_counts(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(words.word_counts(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan
    status = plan_text(lifecycle.query_status(spark, sf001))
    assert "ReadSchema: struct<query_id:string,seq:bigint,kind:string,error:string>" in status


def test_completed_batch_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(batches.last_completed_batch(spark, sf001))
    assert "PushedFilters: [IsNotNull(ended_ms)]" in plan


def test_latest_status_aggregates_partially(spark, sf001):
    plan = plan_text(lifecycle.app_status(spark, sf001))
    assert "partial_max_by" in plan and plan.count("Exchange hashpartitioning") == 1


def test_per_batch_top_n_limits_before_the_shuffle(spark, sf001):
    plan = plan_text(words.batch_preview(spark, sf001))
    partial = plan.index("WindowGroupLimit [batch_start")
    assert ", Partial" in plan[partial:] and ", Final" in plan
    assert plan.count("Window [row_number()") == 1


def test_predecessors_are_found_range_by_range(spark, sf001):
    from tallyscope.plans import progress

    plan = plan_text(progress.query_rates(spark, sf001))
    assert "FLOOR((cast(batch_id as double) / 100000.0))" in plan or "_bucket" in plan


def test_global_rank_has_no_unpartitioned_window_over_rows(spark, sf001):
    plan = plan_text(words.rank_words(spark, sf001))
    # The only window without a partition key runs over the per-partition offsets table.
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]
