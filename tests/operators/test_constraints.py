import pytest

from skerry.operators.constraints import (
    create_keyed_table,
    insert_with_constraints,
    find_key_violations,
)
from skerry.sources.literal import literal_table
from tests.support import assert_same_rows


def test_find_key_violations_returns_only_null_and_duplicate_keys(spark):
    df = literal_table(
        spark, [("a", 1), ("a", 1), ("A", 1), ("", 1), (None, 1)], "name string, n int"
    )
    assert_same_rows(
        find_key_violations(df, ["name", "n"]),
        [("a", 1, 2, False, True), (None, 1, 1, True, False)],
    )


def test_insert_rejects_invalid_rows_with_reason_and_never_truncates(
    spark, database, at_any_scale
):
    table_name = f"{database}.users"
    create_keyed_table(spark, table_name, "id BIGINT NOT NULL, name VARCHAR(3)", ["id"])
    first_batch = [
        (1, "\U0001f600" * 3),
        (2, "long"),
        (2, "ok"),
        (3, None),
        (3, None),
        (None, "x"),
        (4, "abc "),
    ]
    insert_with_constraints(
        literal_table(spark, first_batch, "id int, name string"), table_name
    )
    insert_with_constraints(
        literal_table(spark, [("new", 1), ("ok", 5)], "name string, id bigint"),
        table_name,
    )

    assert_same_rows(
        spark.table(table_name),
        [(1, "\U0001f600" * 3), (2, "ok"), (3, None), (5, "ok")],
    )
    assert_same_rows(
        spark.table(f"{table_name}_refused"),
        [
            (2, "long", "too_long"),
            (4, "abc ", "too_long"),
            (3, None, "repeated_key"),
            (None, "x", "null_key"),
            (1, "new", "key_exists"),
        ],
    )


def test_insert_requires_primary_key(spark, database):
    spark.sql(f"CREATE TABLE {database}.plain (id BIGINT) USING parquet")
    with pytest.raises(ValueError, match="no primary key"):
        insert_with_constraints(spark.range(1), f"{database}.plain")
