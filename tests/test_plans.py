"""Physical plans: one Python stage for extraction, native windows for features, pruned scans."""

from hoopframe.plans import gamelog


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_job_is_native_and_removes_copies_before_shuffling(spark, small_dir):
    plan = plan_text(gamelog.game_features_frame(spark, small_dir))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInArrow" not in plan
    lines = [line.strip(" +-:") for line in plan.splitlines()]
    steps = [line.split("(")[0].split(" ")[0] for line in lines if line.startswith(("Exchange", "HashAggregate", "Window"))]
    # Top down: the windows over the distinct rows partitioned by table, the final
    # de-duplication, the exchange of the copies, and the map-side partial de-duplication.
    assert steps == ["Window", "Exchange", "HashAggregate", "Exchange", "HashAggregate"]
    by_table = [line for line in lines if line.startswith("Exchange hashpartitioning(feed_id#")]
    assert len(by_table) == 1 and by_table[0].split(",")[1].strip(" )").isdigit()


def test_feature_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(gamelog.game_features_frame(spark, small_dir))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "plus_minus" not in read_schema and "fetched_at" not in read_schema and "game_date" in read_schema


def ancestors(plan: str, line_index: int) -> list[str]:
    """Operator lines above ``line_index`` in the plan tree, nearest first."""
    lines = plan.splitlines()

    def depth(line):
        return next((i for i, ch in enumerate(line) if ch.isalpha()), len(line))

    out, current = [], depth(lines[line_index])
    for line in reversed(lines[:line_index]):
        if depth(line) < current:
            out.append(line.strip(" +-:"))
            current = depth(line)
    return out


def test_requested_pages_are_parsed_without_shuffling_bodies(spark, small_dir):
    from hoopframe.plans import requests

    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = plan_text(requests.game_logs_job(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    lines = plan.splitlines()
    body_scans = [i for i, line in enumerate(lines) if "FileScan" in line and "html#" in line]
    assert len(body_scans) == 1
    path = ancestors(plan, body_scans[0])
    upto = next(i for i, op in enumerate(path) if op.startswith("MapInArrow"))
    between = path[:upto]
    # Only broadcast joins and, for inputs in few read splits, a round-robin spread.
    assert not [op for op in between if "hashpartitioning" in op or "Aggregate" in op or op.startswith("Sort")]
    assert any(op.startswith("BroadcastHashJoin") for op in between)
