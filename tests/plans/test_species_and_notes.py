"""Tests for the species and text classifiers, evaluated by accuracy on held-out data."""

from statistics import mean

from pyspark.sql import functions as F

from skerry.ml.metrics import accuracy
from skerry.ml.registry import ModelRegistry
from skerry.plans.flowers import models
from skerry.plans.flowers import queries as flowers
from skerry.plans.notes import queries as notes
from skerry.plans.notes.addresses import import_texts_and_uris
from skerry.plans.notes.corpus import (
    import_notes,
    read_notes,
    train_and_predict_categories,
)
from skerry.sources.csv_files import write_csv
from skerry.sources.datasets import load_table
from skerry.sources.literal import literal_table
from tests.support import assert_same_rows, collect_column, collect_rows


def accuracy_by(predictions, group_col, label_col):
    return dict(
        collect_rows(
            predictions.groupBy(group_col).agg(
                accuracy(label_col, f"predicted_{label_col}")
            )
        )
    )


def test_tree_generalises_and_is_independent_of_partitioning(spark, data_dir):
    specimens = load_table(spark, data_dir, "flowers")
    registry = ModelRegistry.in_scratch(spark)
    predictions = models.train_tree(specimens.repartition(5), registry, "tree")
    split_accuracy = accuracy_by(predictions, "split_name", "species")
    assert split_accuracy["train"] >= 0.96 and split_accuracy["test"] >= 0.9
    assert (
        registry.reports("tree")["accuracy"].first().accuracy == split_accuracy["test"]
    )
    assert_same_rows(
        flowers.tree_predictions(spark, data_dir), collect_rows(predictions)
    )


def test_balanced_logistic_model_has_high_recall_for_every_species(spark, data_dir):
    predictions = flowers.logistic_predictions(spark, data_dir).dropna()
    assert min(accuracy_by(predictions, "species", "species").values()) >= 0.9
    assert all(
        1 / 3 <= probability <= 1
        for probability in collect_column(predictions, "predicted_prob")
    )


def test_class_report_matches_logistic_predictions(spark, data_dir):
    predictions = flowers.logistic_predictions(spark, data_dir).dropna()
    precision, recall = (
        accuracy_by(predictions, group_col, "species")
        for group_col in ("predicted_species", "species")
    )
    expected = [(species, precision[species], recall[species]) for species in recall]
    expected.append(("macro", mean(precision.values()), mean(recall.values())))
    report = flowers.logistic_class_report(spark, data_dir)
    assert_same_rows(
        report.select("species", "precision_score", "recall_score"), expected
    )


def test_specimens_with_invalid_measurements_are_kept_with_null_prediction(
    spark, odd_dir
):
    predictions = flowers.logistic_predictions(spark, odd_dir).collect()
    assert len(predictions) == 90
    assert all(
        (row.predicted_species is None) == (row.flower_id % 13 >= 10)
        for row in predictions
    )


def test_photo_model_also_scores_unlabelled_photos(spark, data_dir):
    registry = ModelRegistry.in_scratch(spark)
    predictions = models.train_photos(
        load_table(spark, data_dir, "flowers"), registry, "photo"
    )
    assert accuracy_by(predictions, "split_name", "species")["test"] >= 0.84
    for row in predictions.collect():
        assert row.predicted_species and (row.species is None) == (
            row.split_name is None
        )
    assert set(registry.reports("photo")) == {
        "labels",
        "trials",
        "accuracy",
        "class_report",
        "confusion",
    }


def test_retained_model_versions_reproduce_predictions(spark, data_dir):
    versions = flowers.model_versions(spark, data_dir)
    assert collect_rows(
        versions, "model_name", "model_version", "features", "changed_predictions"
    ) == [
        ("species", 1, "petal_length", 0),
        ("species", 2, "petal_length,petal_width,sepal_length,sepal_width", 0),
    ]
    assert min(collect_column(versions, "accuracy")) >= 0.85


def test_import_notes_preserves_values_except_empty_strings(
    spark, odd_dir, tmp_path, database
):
    original = load_table(spark, odd_dir, "labelled_texts").drop("text_id")
    write_csv(original, str(tmp_path), header=False)
    expected = [
        (content or None, label or None) for content, label in collect_rows(original)
    ]
    assert_same_rows(import_notes(spark, str(tmp_path), f"{database}.notes"), expected)


def test_text_model_is_accurate_and_row_counts_reconcile(spark, data_dir, tmp_path):
    original = load_table(spark, data_dir, "labelled_texts")
    registry = ModelRegistry.in_scratch(spark)
    write_csv(original, str(tmp_path), header=False)
    predictions = train_and_predict_categories(
        read_notes(spark, str(tmp_path), numbered=True), registry, "notes"
    )

    assert accuracy_by(predictions, "split_name", "label")["test"] >= 0.8
    assert_same_rows(
        predictions.select("text_id"),
        collect_rows(notes.deduplicated(spark, data_dir), "text_id"),
    )
    num_read, num_invalid, num_duplicates, num_examples = registry.reports("notes")[
        "cleaning"
    ].first()
    assert (num_read, num_examples) == (
        original.count(),
        predictions.count(),
    ) and num_read == num_invalid + num_duplicates + num_examples


def test_documents_are_classified_by_vocabulary_shared_with_notes(spark, tmp_path):
    text_and_label = F.when(
        F.col("id") % 2 == 0, F.lit(["soup bread", "meals"])
    ).otherwise(F.lit(["train ticket", "journeys"]))
    labelled = spark.range(60).select(
        "id", F.concat_ws(" ", text_and_label[0], "id"), text_and_label[1]
    )
    labelled.toDF("text_id", "content", "label").write.parquet(
        f"{tmp_path}/labelled_texts.parquet"
    )
    documents = [
        (1, "Notes. " * 5000 + "Bread and SOUP."),
        (2, "A train."),
        (3, "..."),
        (4, None),
    ]
    literal_table(spark, documents, "object_id bigint, body string").write.parquet(
        f"{tmp_path}/bucket_objects.parquet"
    )
    categories = notes.document_categories(spark, str(tmp_path)).drop("confidence")
    assert_same_rows(categories, [(1, "meals"), (2, "journeys"), (3, None), (4, None)])


def test_stored_model_is_accurate_on_unseen_specimens(spark, data_dir):
    scores = flowers.stored_model_scores(spark, data_dir).collect()
    test_count = (
        models.filter_valid_specimens(load_table(spark, data_dir, "flowers"))
        .filter("photo_vector IS NOT NULL")
        .count()
    )
    assert (
        sum(row.support for row in scores)
        == sum(row.predicted for row in scores)
        == test_count
    )
    assert {row.accuracy for row in scores} == {
        sum(row.correct for row in scores) / test_count
    }
    assert scores[0].accuracy >= 0.88


def test_uris_resolve_by_exact_match_and_unresolved_rows_are_not_saved(
    spark, tmp_path, database, at_any_scale
):
    object_rows = [
        (2, "b", "x/y", "second"),
        (1, "b/x", "y", "first"),
        (3, "b", "a%+", ""),
        (4, "b", "blank", None),
    ]
    objects = literal_table(
        spark,
        object_rows,
        "object_id bigint, bucket_name string, object_name string, body string",
    )
    valid_rows = 2 * [
        ("gs://b/x/y", "fetched", "first"),
        ("gs://b/a%+", "fetched", ""),
        ("GS://b", "inline", "GS://b"),
    ]
    rejected_rows = [
        ("gs://b/blank", "not_found", None),
        ("gs://B/x/y", "not_found", None),
        (None, "empty", None),
    ]
    (tmp_path / "labels.csv").write_text(
        "".join(f"{source or ''},\n" for source, _, _ in valid_rows + rejected_rows)
    )
    records = import_texts_and_uris(
        spark, str(tmp_path), objects, f"{database}.examples"
    )
    assert_same_rows(records.drop("label"), valid_rows + rejected_rows)
    assert_same_rows(spark.table(f"{database}.examples").drop("label"), valid_rows)
