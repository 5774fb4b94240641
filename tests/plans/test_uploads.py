import pytest

from skerry.operators import lookup
from skerry.plans.documents import uploads
from skerry.session import using_settings
from skerry.sources.datasets import load_table
from skerry.streaming.sql import UPLOAD_SUMMARIES
from skerry.workspace import pin
from tests.support import assert_matches_sql, connect_duckdb, physical_plan


@pytest.mark.parametrize("few_notices", [True, False])
def test_pushdown_applies_only_to_small_batches_and_preserves_results(
    spark, odd_dir, monkeypatch, few_notices
):
    plans = []
    monkeypatch.setattr(uploads, "_MOST_VALUES_PUSHED", 100 if few_notices else 0)
    monkeypatch.setattr(
        lookup, "pin", lambda df: plans.append(physical_plan(df)) or pin(df)
    )
    notifications = pin(
        uploads.decode_notifications(load_table(spark, odd_dir, "topic_messages"))
    )
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        processed = uploads.process_notifications(
            notifications, load_table(spark, odd_dir, "bucket_objects")
        )
    outcomes = processed.select("seq", "outcome", "object_id", "summary")
    assert_matches_sql(outcomes, connect_duckdb(odd_dir), UPLOAD_SUMMARIES)

    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    pushdown_flags = [
        ("In(object_id" if "body#" in scan else "In(object_name") in scan
        for scan in scans
    ]
    assert len(scans) >= 2 and set(pushdown_flags) == {few_notices}
