import csv
import hashlib
import random
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest

from skerry.plans.documents.inventory import checksum_files
from skerry.session import using_settings
from skerry.sources import files
from skerry.sources.csv_files import read_csv, write_csv
from skerry.sources.detection import cast_to_detected, detect_types
from skerry.sources.literal import literal_table
from skerry.sources.storage import write_json_atomic, find, read_json
from tests.support import (
    assert_same_rows,
    max_partition_rows,
    physical_plan,
    collect_rows,
)

PAIR_SCHEMA = "a string, b string"


def test_csv_round_trip_preserves_values_except_empty_strings(spark, tmp_path):
    rows = [
        ("a\r\nb", "y\r"),
        (' "x", ', "\\"),
        ("#c", None),
        (None, None),
        ("007", "null"),
    ]
    write_csv(
        literal_table(spark, [*rows, ("", "")], PAIR_SCHEMA),
        str(tmp_path),
        header=False,
        single_file=True,
    )
    assert_same_rows(
        read_csv(spark, str(tmp_path), PAIR_SCHEMA, header=False, multiline=True),
        [*rows, (None, None)],
    )


def test_reads_crlf_csv_with_embedded_lf_in_first_field(spark, tmp_path):
    (tmp_path / "notes.csv").write_bytes(b'"a\nb",x\r\nc,\r\n')
    assert_same_rows(
        read_csv(spark, str(tmp_path), PAIR_SCHEMA, header=False, multiline=True),
        [("a\nb", "x"), ("c", None)],
    )


def test_multiline_csv_larger_than_split_size_preserves_values(spark, tmp_path):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices('ab é,"\n\r\\', k=rng.choice([1, 2, 5, 40])))
        for _ in range(800)
    ]
    rows = [*zip(texts[::2], texts[1::2]), ("longer than a split\n" * 200, "end")]
    with open(tmp_path / "notes.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("a", "b"), *rows])
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert_same_rows(
            read_csv(spark, str(tmp_path), PAIR_SCHEMA, multiline=True), rows
        )


@pytest.mark.parametrize("schema", [PAIR_SCHEMA, None])
def test_large_csv_without_multiline_records_is_read_in_parallel(
    spark, tmp_path, schema
):
    rows = [(f'"{index}", quoted', str(index)) for index in range(400)]
    with open(tmp_path / "notes.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("a", "b"), *rows])
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        records = read_csv(spark, str(tmp_path), schema, multiline=True)
        assert_same_rows(records, rows)
        assert max_partition_rows(records) < len(
            rows
        ) / 4 and "Exchange" not in physical_plan(records)


@pytest.mark.parametrize("split_bytes", ["300", "1m"])
@pytest.mark.parametrize("line_ends", [("\n", "\r\n"), ("\r\n", "\n")])
def test_line_ending_is_detected_per_file_regardless_of_first_record(
    spark, tmp_path, line_ends, split_bytes
):
    first_fields = [
        "plain",
        "line\n" * 300,
        "line\r\n" * 300,
        "\nboth\r\nends\n",
        "\r\nboth\nends\r\n",
        "a\rb",
        '"\n"\n',
    ]
    file_specs = [
        ([(first_field, "home"), ("next", "meals")], line_end)
        for first_field in first_fields
        for line_end in line_ends
    ]
    for index, (rows, line_end) in enumerate(file_specs):
        csv_rows = [
            ",".join(
                v if v.isalpha() else '"' + v.replace('"', '""') + '"' for v in row
            )
            for row in rows
        ]
        (tmp_path / f"{index:02d} [a] 100%.csv").write_bytes(
            "".join(row + line_end for row in csv_rows).encode()
        )
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        records = read_csv(
            spark, str(tmp_path), PAIR_SCHEMA, header=False, multiline=True
        )
        assert_same_rows(records, [row for rows, _ in file_specs for row in rows])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_unescaped_quotes_and_blank_lines_parse_identically_with_or_without_multiline_records(
    spark, tmp_path, line_end
):
    lines = ['\ufeffa 5" disk,home', "", 'c 3" nail,garden', "#d, e "]
    (tmp_path / "plain.csv").write_bytes(line_end.join(lines).encode())
    (tmp_path / "spanning.csv").write_bytes(
        line_end.join([*lines, '"x\ny\r\nz",']).encode()
    )
    rows = [('a 5" disk', "home"), ('c 3" nail', "garden"), ("#d", " e ")]
    records = read_csv(spark, str(tmp_path), PAIR_SCHEMA, header=False, multiline=True)
    assert_same_rows(records, [*rows, *rows, ("x\ny\r\nz", None)])


def test_leading_bom_is_preserved_in_quoted_value(spark, tmp_path):
    write_csv(
        literal_table(spark, [("\ufeffa", None)], PAIR_SCHEMA),
        str(tmp_path),
        header=False,
        quote_all=True,
    )
    assert collect_rows(
        read_csv(spark, str(tmp_path), PAIR_SCHEMA, header=False, multiline=True)
    ) == [("\ufeffa", None)]


def test_malformed_multiline_record_fails_job(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('a,b\n"c\nd",e,f\n')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(
            spark, str(tmp_path), PAIR_SCHEMA, header=False, multiline=True
        ).collect()


def test_header_order_mismatch_fails_job(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="does not conform to the schema"):
        read_csv(spark, str(tmp_path), PAIR_SCHEMA, multiline=True).collect()


def test_write_csv_overwrites_only_previous_output(spark, tmp_path):
    for num_rows in (3, 1):
        write_csv(spark.range(num_rows), str(tmp_path))
    assert collect_rows(read_csv(spark, str(tmp_path))) == [("0",)]
    (tmp_path / "precious.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "precious.txt"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "precious.txt").read_text() == "keep me"


def test_type_detection_checks_every_value(spark):
    columns = {
        "whole": ["007", "-1", ""],
        "huge": ["9" * 25, "1", None],
        "padded": [" 3 ", "4", "5.50"],
        "the.day": ["2015-01-31", None, "2016-02-29"],
        "no_day": ["2015-01-31", None, "2015-02-29"],
        "junk": ["1", "2", "NA"],
        "blank": [None, "", None],
    }
    df = literal_table(
        spark, zip(*columns.values()), ", ".join(f"`{name}` string" for name in columns)
    )
    detected_types = detect_types(df).orderBy("column_no")
    assert collect_rows(detected_types, "filled", "detected_type") == [
        *[(2, "integer"), (2, "integer"), (3, "float"), (2, "date")],
        *[(2, "string"), (3, "string"), (0, "string")],
    ]
    typed_df = cast_to_detected(df, detected_types)
    assert typed_df.first() == (
        7,
        Decimal("9" * 25),
        3.0,
        date(2015, 1, 31),
        "2015-01-31",
        "1",
        None,
    )


def test_checksums_full_content_of_files_matching_glob(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    contents = {
        "a b%20+.pdf": b"\xff\r\n",
        "deep/copy.pdf": b"\xff\r\n",
        "other.bin": b"x",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    digest = hashlib.sha256(b"\xff\r\n").hexdigest()
    checksums = checksum_files(spark, str(tmp_path), "*.pdf")
    assert_same_rows(checksums, [("a b%20+.pdf", 3, digest), ("copy.pdf", 3, digest)])


def test_file_listing_is_distributed_and_skewed_directory_is_read_in_parallel(
    spark, tmp_path
):
    names = [f"shelf-{max(index, 560)}/{index}.pdf" for index in range(600)]
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(name)
    files_df = files.read_whole_files(spark, str(tmp_path), "*.pdf")
    assert files_df.inputFiles() == []
    assert_same_rows(
        files_df.select("path", "content"),
        [(f"file:{tmp_path}/{name}", name.encode()) for name in names],
    )
    assert (
        max_partition_rows(files_df)
        <= 20 + 1.5 * len(names) / spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize(
    "pattern", ["*", "*.{pdf,gz}", "[!a-c]?*.pdf", r"\[1\]*", "nothing"]
)
def test_read_whole_files_matches_spark_binary_file_reader(spark, tmp_path, pattern):
    names = [
        "a.pdf",
        "A.PDF",
        "b.pdf.bak",
        "plain.gz",
        "[1] é%41#?.pdf",
        "two\nlines.pdf",
        "folder.pdf/x/y/deep.pdf",
    ]
    names += [
        ".dot.pdf",
        "_under.pdf",
        "_k=v/keyed.pdf",
        "_draft/in.pdf",
        ".git/in.pdf",
        "half.pdf._COPYING_",
    ]
    folder = tmp_path / "a folder 100%"
    for name in names:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(name.encode() + b"\xff\r\n")
    (folder / "empty.pdf").touch()
    (folder / "bare").mkdir()
    (folder / "link.pdf").symlink_to(folder / "a.pdf")
    expected = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(str(folder))
    )
    actual = files.read_whole_files(spark, str(folder), pattern)
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual, collect_rows(expected))


def test_read_whole_files_accepts_single_file_and_directory_glob(spark, tmp_path):
    (tmp_path / "one").mkdir()
    (tmp_path / "one/a.pdf").write_bytes(b"a")
    for path in (f"{tmp_path}/one/a.pdf", f"{tmp_path}/o*"):
        assert collect_rows(
            files.read_whole_files(spark, path, "*.pdf"), "content"
        ) == [(b"a",)]


def test_large_files_are_yielded_in_small_batches(tmp_path):
    content = bytes(3 * 2**20)
    (tmp_path / "large").write_bytes(content)
    listing = pa.record_batch({"path": ["large"] * 8, "length": [len(content)] * 8})
    batches = list(files._read_files(f"file:{tmp_path}/", [listing]))
    assert max(map(len, batches)) <= 2
    assert pa.Table.from_batches(batches)["content"].to_pylist() == [content] * 8


def test_json_file_is_write_once_in_directory_with_glob_characters(spark, tmp_path):
    folder = f"{tmp_path}/odd [1] {{name}}"
    write_json_atomic(spark, f"{folder}/facts.json", {"name": "Zoë"})
    with pytest.raises(FileExistsError):
        write_json_atomic(spark, f"{folder}/facts.json", {})
    (path,) = find(spark, folder, "*.json")
    assert read_json(spark, path) == {"name": "Zoë"}
