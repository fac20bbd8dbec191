"""Tests for query plan properties that determine whether a job scales on a large cluster."""

import re
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from coinmill.operators.history import get_daily_closes
from coinmill.operators.increments import offset_bands, filter_new_rows, unseen
from coinmill.operators.messages import build_table_rows
from coinmill.plans.crawl.crawlers import catalog_findings
from coinmill.plans.crawl.requests import count_entries
from coinmill.plans.quality.responses import find_rejects
from coinmill.registry import all_jobs
from coinmill.runtime import SHARED_FOLDER_SETTING, materialize, shared_folder
from coinmill.schemas import POSITION_COLUMNS
from coinmill.sources.inputs import read_input
from coinmill.sources.logs import FolderLog, recorded_log
from coinmill.sources.tables import Table
from tests.skewed_data import generate_skewed_tables
from tests.support import (
    append_stream_file,
    make_input_df,
    message,
    get_physical_plan,
    settings,
    write_tables,
)
from tests.task_sizes import count_physical_operators, read_shuffle_row_counts

# One job for each way in which a hot key could end up in one task.
SKEW_PRONE_JOBS = [
    "file_download",
    "coin_identity_clusters",
    "market_history_merge",
    "stream_topic_match",
    "catalog_versions",
    "catalog_run_diff",
    "market_crawl",
    "daily_market_ranks",
    "symbol_collisions",
    "batch_page",
    "markets_for_ids",
    "markets_with_catalog",
    "trailing_24h_figures",
    "smoothed_prices",
    "price_outliers",
    "log_offset_gaps",
    "stream_catalog_enrich",
    "stream_quote_sessions",
    "first_non_empty",
    "cross_rates",
    "history_retention",
    "quote_anomaly_scores",
]
SMALL_ROW_COUNT = 300


@pytest.fixture(scope="module")
def event_dir(tmp_path_factory) -> Path:
    data_dir = write_tables(
        tmp_path_factory.mktemp("skewed"), **generate_skewed_tables()
    )
    log_dir = tmp_path_factory.mktemp("events")
    command = [
        sys.executable,
        "-m",
        "tests.task_sizes",
        data_dir,
        log_dir,
        *SKEW_PRONE_JOBS,
    ]
    subprocess.run(command, cwd=Path(__file__).parent.parent, check=True, timeout=900)
    return log_dir


@pytest.fixture(scope="module")
def stages(event_dir) -> dict[str, list[list[int]]]:
    return read_shuffle_row_counts(event_dir)


@pytest.mark.parametrize("name", SKEW_PRONE_JOBS)
def test_hot_key_does_not_cause_task_skew(stages, name):
    assert any(
        sum(task_row_counts) > SMALL_ROW_COUNT for task_row_counts in stages[name]
    )
    for task_row_counts in stages[name]:
        assert max(task_row_counts, default=0) <= max(
            SMALL_ROW_COUNT, sum(task_row_counts) / 4
        )


def test_plans_have_no_cross_joins_or_row_wise_python_udfs(event_dir):
    forbidden_operators = {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    }
    assert not forbidden_operators & set(count_physical_operators(event_dir))


@pytest.fixture
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def test_load_parses_each_message_once_without_shuffle(spark, sample_dir, whole_plans):
    df = build_table_rows(recorded_log(spark, sample_dir).read("markets"), "markets")
    plan = get_physical_plan(df.filter("current_price > 0 AND days_from_ath > 0"))
    assert "Exchange" not in plan
    # The second from_json is the strict validation, run only on potentially malformed messages.
    assert re.findall(r"from_json\(ArrayType\((\w+)", plan) == [
        "StructType",
        "ArrayType",
    ]
    assert "EqualTo(topic,markets)" in plan


@pytest.mark.parametrize("name", ["log_scan", "catalog_scan", "message_text"])
def test_scans_do_not_shuffle(spark, sample_dir, name):
    assert "Exchange" not in get_physical_plan(all_jobs()[name](spark, sample_dir))


@pytest.mark.parametrize("unpack", [find_rejects, catalog_findings, count_entries])
def test_response_body_is_split_into_elements_once(spark, rough_dir, unpack):
    plan = get_physical_plan(unpack(read_input(spark, rough_dir, "api_responses")))
    assert plan.count("Contains(body") == 1


def test_load_codegen_stays_below_jit_method_size_limit(spark, tmp_path, capsys):
    append_stream_file(tmp_path, "message_log", [])
    messages_df = FolderLog(spark, str(tmp_path)).read("markets")
    build_table_rows(messages_df, "markets", keep=messages_df.columns).explain(
        "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_reports_use_column_pruning_and_predicate_pushdown(
    spark, rough_dir, whole_plans
):
    plan = get_physical_plan(
        get_daily_closes(read_input(spark, rough_dir, "market_history"))
    )
    columns = re.findall(r"(\w+):", plan.partition("ReadSchema:")[2])
    assert columns == ["doc_id", "gecko_id", "current_price", "last_updated"]
    assert "GreaterThan(current_price,0.0)" in plan


def test_filter_new_rows_pushes_down_batch_offset_range(spark, tmp_path, whole_plans):
    table = Table(spark, tmp_path)
    table.append(make_input_df(spark, "message_log", [message(1, {})]))
    batch_df = make_input_df(
        spark, "message_log", [message(offset, {}) for offset in (700, 900)]
    )
    plan = get_physical_plan(
        filter_new_rows(batch_df, table, POSITION_COLUMNS, offset_bands())
    )
    assert "GreaterThanOrEqual(msg_offset,700), LessThanOrEqual(msg_offset,900)" in plan
    assert "LessThanOrEqual(msg_partition,0)" in plan


def test_stored_messages_are_dropped_before_payloads_are_shuffled(spark, tmp_path):
    table = Table(spark, tmp_path)
    batch_df = make_input_df(spark, "message_log", [message(1, {})])
    table.append(batch_df)
    plan = get_physical_plan(unseen(batch_df, table))
    assert plan.rindex("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_materialize_checkpoints_to_shared_folder(spark):
    materialize(spark.range(1))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_files = set(checkpoint_dir.glob("rdd-*/part-*"))
    checkpointed_df = materialize(spark.range(5, numPartitions=2))
    assert len(set(checkpoint_dir.glob("rdd-*/part-*")) - existing_files) == 2
    assert checkpoint_dir.is_relative_to(shared_folder(spark).removeprefix("file:"))
    assert checkpointed_df.count() == 5


def test_shared_folder_setting_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
