import re

import pytest
from pyspark.sql import functions as F

from ebbline.churn import user_log
from ebbline.churn.features import features_at
from ebbline.churn.history import history_at
from ebbline.churn.user_log import UserLog
from ebbline.plans.event_log import read_events
from ebbline.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_sample_data_dir,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def events(spark):
    """Return the sample log, skewed by assigning a third of all events to one user."""
    log = read_events(spark, get_sample_data_dir("sf0.001"))
    skewed_user_id = F.when(
        F.col("session_id") % 3 == 0, log.first().user_id
    ).otherwise(F.col("user_id"))
    return log.withColumn("user_id", skewed_user_id)


@pytest.fixture(scope="module")
def requests(spark):
    return read_table(spark, get_sample_data_dir("sf0.001"), "cutoff_requests")


@pytest.fixture(scope="module")
def path(events, tmp_path_factory):
    log_dir = str(tmp_path_factory.mktemp("logs") / "by user")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(user_log, "MIN_HOT_EVENTS", 500)
        UserLog.write(events, log_dir, buckets=3)
    return log_dir


def get_pre_aggregation_operators(plan):
    """For each log scan, yield its downstream operators up to and including the first aggregate."""
    nodes = [
        re.match(r"([ :+-]*)(?:\*\(\d+\) )?(\w*)(.*)", line)
        for line in plan.splitlines()
    ]
    for index, scan in enumerate(nodes):
        if scan[2] == "FileScan" and re.search(r"\bts#", scan[3]):
            operators, indent = [], len(scan[1])
            for node in reversed(nodes[:index]):
                if len(node[1]) < indent and not any(
                    "Aggregate" in name for name in operators
                ):
                    operators, indent = [*operators, node[2]], len(node[1])
            yield operators


def test_reloaded_log_produces_same_features(spark, events, requests, path):
    for table in spark.catalog.listTables(pattern="user_log_*"):
        spark.sql(f"DROP TABLE {table.name}")
    log = UserLog.read(spark, path)
    assert collect_sorted_rows(log.hot.select("user_id").distinct()) == [
        (events.first().user_id,)
    ]
    assert log.events.count() == events.count()
    assert_same_rows(log.features_at(requests), features_at(events, requests))


def test_bucketing_avoids_shuffle_and_sort_before_aggregation(
    spark, as_if_large, events, requests, path
):
    log = UserLog.read(spark, path)
    plan = get_physical_plan(history_at(log.ordinary, requests, buckets=log.buckets))
    bucketed_ops = list(get_pre_aggregation_operators(plan))
    assert len(bucketed_ops) == 3 and not {"Exchange", "Sort"} & set(
        sum(bucketed_ops, [])
    )
    assert not re.search(r"Exchange hashpartitioning\([^)]*(session_id|song)", plan)
    unbucketed_ops = get_pre_aggregation_operators(
        get_physical_plan(history_at(events, requests))
    )
    assert {"Exchange", "Sort"} <= set(sum(unbucketed_ops, []))


def test_overwriting_or_reading_incomplete_log_raises(spark, events, path):
    with pytest.raises(FileExistsError):
        UserLog.write(events, path)
    with pytest.raises(FileNotFoundError, match="no complete log"):
        UserLog.read(spark, f"{path}/hot")
