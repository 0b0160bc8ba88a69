"""Tests for loading large CSVs. All exports written here, valid or malformed, are synthetic."""

import csv
import datetime
import io
import random
import re
from itertools import pairwise

import pytest

from martsmith.ingest.large_export import csv_large_file_load
from martsmith.sources.csv_records import split_blocks_into_lines, assemble_records
from martsmith.sources.schemas import REVIEW_EXPORT, REVIEWS
from tests.support import (
    assert_same_rows,
    at,
    data_dir,
    query_duckdb,
    create_source_df,
    settings,
    write_tables,
)


def parse_with_stdlib_csv(text: str) -> tuple[list[tuple], int]:
    """Parse a review export and return the valid records and the total record count."""

    def parse_field(value, pattern, parser):
        if value and not re.fullmatch(pattern, value, re.ASCII):
            raise ValueError(value)
        return value and parser(value)

    csv.field_size_limit(1 << 30)
    header, *records = filter(
        None, csv.reader(io.StringIO(text.lstrip("\ufeff"), newline=""))
    )
    valid_records = []
    for record in (record for record in records if len(record) == len(header)):
        fields = {name.lower(): value or None for name, value in zip(header, record)}
        review_id, order_id, score, title, message, *timestamps = map(
            fields.get, REVIEWS.columns
        )
        try:
            score = parse_field(score, r"-?\d+", int)
            pattern = r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?"
            timestamps = [
                parse_field(ts, pattern, datetime.datetime.fromisoformat)
                for ts in timestamps
            ]
        except ValueError:
            continue
        if review_id and -(2**31) <= (score or 0) < 2**31:
            valid_records.append(
                (review_id, order_id, score, title, message, *timestamps)
            )
    return valid_records, len(records)


def split_into_random_blocks(
    text: str, num_blocks: int, rng: random.Random
) -> list[tuple[int, str]]:
    offsets = [0, *sorted(rng.sample(range(1, len(text)), num_blocks - 1)), len(text)]
    return rng.sample(
        [(3 * start, text[start:end]) for start, end in pairwise(offsets)], num_blocks
    )


@pytest.mark.parametrize("from_file", [False, True])
def test_sample_export_load_matches_stdlib_csv_reader(spark, tmp_path, from_file):
    folder = data_dir("sf0.01")
    csv_path = tmp_path / "export.csv"
    text = "".join(
        content for _, content in sorted(query_duckdb(folder, "FROM review_export"))
    )
    csv_path.write_bytes(text.encode())
    valid_records, total = parse_with_stdlib_csv(text)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        loaded_df = csv_large_file_load(
            spark, folder, str(tmp_path), str(csv_path) if from_file else None
        )
    assert loaded_df.schema.simpleString() == REVIEWS.schema.simpleString()
    assert_same_rows(loaded_df, valid_records)
    assert spark.read.parquet(
        f"{tmp_path}/quarantine/order_reviews"
    ).count() == total - len(valid_records)


def test_loads_export_split_into_single_character_blocks(spark, tmp_path):
    header = "REVIEW_ID,review_score,review_comment_message,review_creation_date"
    text = (
        f'\ufeff\r\n{header}\r\nr1,5,"a ""b"",\r\n\nr9,1,\\",2022-01-02\r\n\n{header}\n'
    )
    text += ',1,,\nr2,1\r\n"r3","",5" nails,'
    folder = write_tables(
        tmp_path,
        {REVIEW_EXPORT: split_into_random_blocks(text, len(text), random.Random(1))},
    )
    loaded_df = csv_large_file_load(spark, folder, f"{tmp_path}/out").select(
        header.split(",")
    )
    comment = 'a "b",\r\n\nr9,1,\\'
    assert_same_rows(
        loaded_df,
        [("r1", 5, comment, at("2022-01-02")), ("r3", None, '5" nails', None)],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine/order_reviews")
    assert_same_rows(
        quarantine_df.select("position", "reason", "record"),
        [
            (6, "bad_value", header),
            (7, "missing_id", ",1,,"),
            (8, "wrong_width", "r2,1"),
        ],
    )


@pytest.mark.parametrize("page_lines", [1, 7, 10_000])
def test_assembles_records_with_random_quotes_and_line_breaks(spark, page_lines):
    rng = random.Random(2)

    def generate_field() -> str:
        if rng.random() < 0.4:
            return rng.choice(["", "a", 'a"', 'a""', 'a"b'])
        return (
            '"'
            + "".join(rng.choices(['""', ",", "\n", "\n", "a"], k=rng.randrange(7)))
            + '"'
        )

    records = [
        ",".join(generate_field() for _ in range(rng.randrange(1, 5)))
        for _ in range(600)
    ]
    blocks_df = create_source_df(
        spark, REVIEW_EXPORT, *split_into_random_blocks("\n".join(records), 300, rng)
    )
    rows = (
        assemble_records(split_blocks_into_lines(blocks_df, "export.csv"), page_lines)
        .orderBy("line")
        .collect()
    )
    assert [row.text for row in rows] == records


def test_empty_export_returns_no_rows(spark, shops):
    assert csv_large_file_load(spark, shops["empty"]).collect() == []
