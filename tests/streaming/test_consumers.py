import math
import time

import pyarrow as pa
import pytest
from pyspark.ml.classification import NaiveBayes

from skerry.ml.classifier import train
from skerry.ml.examples import in_split, with_split
from skerry.ml.features import WordsOf
from skerry.ml.metrics import accuracy
from skerry.ml.registry import ModelRegistry
from skerry.plans.flowers.models import fit_logistic
from skerry.sources.datasets import load_table
from skerry.sources.literal import literal_table
from skerry.streaming import queries, sql
from skerry.streaming.runner import Pace, read_stream
from skerry.streaming.scoring import score_requests
from skerry.streaming.subscriptions import (
    Subscription,
    delivery_totals,
    payload_fingerprints,
)
from skerry.streaming.totals import live_punctuality, running_word_counts
from skerry.streaming.uploads import UploadSummarizer
from tests.odd_tables import notice
from tests.streaming.arrivals import append_files, crash_after_writing, read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def test_subscriptions_resume_independently_and_receive_messages_exactly_once(
    spark, odd_dir, tmp_path
):
    messages = read_table(odd_dir, "topic_messages")
    topic = append_files(tmp_path / "topic", messages[:20])
    early_subscription, late_subscription = (
        Subscription(spark, topic, str(tmp_path / name)) for name in ("prompt", "tardy")
    )
    early_subscription.pull()
    assert early_subscription.archive().count() == 20
    append_files(tmp_path / "topic", messages[20:], files=2)
    for subscription in (early_subscription, early_subscription, late_subscription):
        subscription.pull(ONE_FILE_PER_BATCH)

    sent_messages = load_table(spark, odd_dir, "topic_messages")
    assert_same_rows(early_subscription.archive(), collect_rows(sent_messages))
    assert_same_rows(
        payload_fingerprints(late_subscription.archive()),
        collect_rows(payload_fingerprints(sent_messages)),
    )
    assert delivery_totals(late_subscription.archive()).filter(
        "topic = 'Audio'"
    ).first()[1:4] == (1, 1, 40)


def test_subscription_stops_after_timeout(spark, odd_dir, tmp_path):
    messages = read_table(odd_dir, "topic_messages")
    subscription = Subscription(
        spark, append_files(tmp_path / "topic", messages), str(tmp_path / "out")
    )
    start_time = time.monotonic()
    subscription.pull(Pace(seconds=2))
    assert 2 <= time.monotonic() - start_time < 60
    assert not spark.streams.active and subscription.archive().count() == len(messages)


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (running_word_counts, "labelled_texts", sql.NOTE_WORD_COUNTS),
        (live_punctuality, "flights_raw", sql.DAILY_CARRIER_PUNCTUALITY),
    ],
    ids=["words", "flights"],
)
def test_running_totals_count_records_exactly_once_after_crash(
    spark, odd_dir, tmp_path, job, table, statement
):
    input_dir = append_files(tmp_path / "in", read_table(odd_dir, table), files=3)
    output_dir = str(tmp_path / "out")
    with crash_after_writing("changes", 1):
        job(spark, input_dir, output_dir, ONE_FILE_PER_BATCH)
    assert_matches_sql(
        job(spark, input_dir, output_dir, ONE_FILE_PER_BATCH).read(),
        connect_duckdb(odd_dir),
        statement,
    )


def test_summaries_are_stable_after_crash_and_corpus_growth(spark, odd_dir, tmp_path):
    objects = read_table(odd_dir, "bucket_objects")
    messages = read_table(odd_dir, "topic_messages")
    objects_dir = append_files(tmp_path / "objects", objects)
    topic = append_files(tmp_path / "topic", messages)
    with crash_after_writing("summaries", 0):
        UploadSummarizer(spark, objects_dir, str(tmp_path / "out")).listen(topic)

    new_objects = [
        {
            "object_id": object_id,
            "bucket_name": "new",
            "object_name": str(object_id),
            "body": "rare one two",
        }
        for object_id in range(100, 150)
    ]
    append_files(
        tmp_path / "objects", pa.Table.from_pylist(new_objects, objects.schema)
    )
    summarizer = UploadSummarizer(spark, objects_dir, str(tmp_path / "out"))
    summarizer.listen(topic)
    assert_matches_sql(
        summarizer.outcomes(), connect_duckdb(odd_dir), sql.UPLOAD_SUMMARIES
    )


def test_finds_late_arriving_object_in_new_file(spark, odd_dir, tmp_path):
    objects = read_table(odd_dir, "bucket_objects")
    messages = read_table(odd_dir, "topic_messages")
    objects_dir = tmp_path / "my objects 100%"
    summarizer = UploadSummarizer(
        spark, append_files(objects_dir, objects, files=3), str(tmp_path / "out")
    )
    late_object = {
        "object_id": 99,
        "bucket_name": "b",
        "object_name": "late",
        "body": "Here at last.",
    }
    for seq in (1, 2):
        message = {"seq": seq, "topic": "documents", "payload": notice("b", "late")}
        summarizer.listen(
            append_files(
                tmp_path / "topic", pa.Table.from_pylist([message], messages.schema)
            )
        )
        append_files(objects_dir, pa.Table.from_pylist([late_object], objects.schema))
    assert_same_rows(
        summarizer.outcomes(),
        [(1, "not_found", None, None), (2, "summarized", 99, "Here at last.")],
    )


def test_requests_are_scored_exactly_once_and_invalid_requests_do_not_fail_stream(
    spark, odd_dir, tmp_path
):
    registry = ModelRegistry.in_scratch(spark)
    registry.save(fit_logistic(load_table(spark, odd_dir, "flowers")), "species")
    for requests in (
        {1: [1.0, 1.0, 1.0, 0.5], 2: [1.0], 3: None},
        {4: [9.0, 1.0, 9.0, 0.5], 5: [math.nan] * 4},
    ):
        input_dir = append_files(
            tmp_path / "in",
            pa.table({"id": list(requests), "instance": list(requests.values())}),
        )
        stream = read_stream(spark, input_dir, "id bigint, instance array<double>")
        responses = score_requests(
            stream, registry, "species", str(tmp_path / "out"), positional="instance"
        )
    assert_same_rows(
        responses,
        [
            (1, "scored", "a"),
            (4, "scored", "A"),
            *((n, "rejected", None) for n in (2, 3, 5)),
        ],
    )


def test_scores_raw_text_requests(spark, tmp_path):
    notes = literal_table(
        spark,
        [("soup", "meals"), ("train", "journeys")],
        "content string, label string",
    )
    registry = ModelRegistry.in_scratch(spark)
    registry.save(train(notes, WordsOf("content"), "label", NaiveBayes()), "subjects")
    input_dir = append_files(
        tmp_path / "in", pa.table({"id": [1, 2], "content": ["Hot SOUP!", None]})
    )
    stream = read_stream(spark, input_dir, "id bigint, content string")
    responses = score_requests(stream, registry, "subjects", str(tmp_path / "out"))
    assert_same_rows(responses, [(1, "scored", "meals"), (2, "rejected", None)])


def test_every_note_is_processed_and_held_out_accuracy_meets_threshold(spark, data_dir):
    notes = with_split(load_table(spark, data_dir, "labelled_texts"), "text_id")
    predictions = queries.note_categories(spark, data_dir).join(notes, "text_id")
    assert predictions.count() == notes.count()
    assert (
        predictions.filter(in_split("test"))
        .dropna()
        .agg(accuracy("label", "predicted_label"))
        .first()[0]
        >= 0.8
    )
