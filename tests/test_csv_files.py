"""Tests for CSV reading and writing. All CSV text here, valid or malformed, is synthetic."""

import random

import pytest

from martsmith.sources.csv_files import infer_csv, read_csv, write_csv
from martsmith.sources.csv_records import MalformedCsvError
from martsmith.sources.schemas import CUSTOMERS, MART_SOURCES, PAYMENTS, REVIEWS
from martsmith.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    data_dir,
    data_moved,
    create_source_df,
    hex_id,
    settings,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# Enough blank lines to span more than one 16 KB block.
NEWLINE_PADDING = "\n" * 20_000


@pytest.fixture(params=["128m", "16k"])
def read(request, spark):
    """Yield a CSV reader that reads files whole or in blocks small enough to split records."""
    with settings(spark, {MAX_PARTITION_BYTES_KEY: request.param}):
        yield lambda path, source: read_csv(
            spark, str(path), source.schema, bool(source.free_text)
        )


@pytest.mark.parametrize("source", MART_SOURCES, ids=lambda source: source.name)
def test_round_trip_preserves_values_and_types(
    spark, messy_dir, tmp_path, read, source
):
    source_df = read_table(spark, messy_dir, source)
    write_csv(source_df.repartition(2), str(tmp_path))
    result_df = read(tmp_path, source)
    assert result_df.dtypes == source_df.dtypes
    assert_same_rows(result_df, source_df)


def test_round_trip_preserves_long_comments(spark, tmp_path, read):
    reviews_df = read_table(spark, data_dir("sf0.01"), REVIEWS)
    write_csv(reviews_df, str(tmp_path))
    assert_same_rows(read(tmp_path, REVIEWS), reviews_df)


def test_compression_reduces_size_and_preserves_rows(spark, tmp_path, read):
    reviews = [
        (hex_id(n), hex_id(-n), 5, None, 'two\n"lines", one text') for n in range(500)
    ]
    reviews_df = create_source_df(spark, REVIEWS, *reviews).coalesce(2)
    with data_moved(spark) as uncompressed_metrics:
        write_csv(reviews_df, f"{tmp_path}/plain")
    with data_moved(spark) as compressed_metrics:
        write_csv(reviews_df, f"{tmp_path}/compressed", compressed=True)
    assert (
        compressed_metrics["written_bytes"]
        < 0.6 * uncompressed_metrics["written_bytes"]
    )
    assert_same_rows(read(tmp_path / "compressed", REVIEWS), reviews_df)


def test_round_trip_preserves_special_characters(spark, tmp_path, read):
    rng, special_chars = (
        random.Random(1),
        "\r\n\"',\\ \t#\0\ufeff\u2028\x85\x1aNé\N{PARTY POPPER}",
    )
    texts = [
        "".join(rng.choices(special_chars, k=rng.randrange(6))) for _ in range(3000)
    ]
    rows = [(f"#{n}", *rng.choices([None] * 300 + texts, k=4)) for n in range(1000)]
    write_csv(create_source_df(spark, CUSTOMERS, *rows), str(tmp_path))
    assert_same_rows(read(tmp_path, CUSTOMERS), rows)


def test_preserves_bare_carriage_return_in_quoted_field(tmp_path, read):
    (tmp_path / "export.csv").write_bytes(b'customer_id,customer_city\nc1,"a\rb"\n')
    assert_same_rows(read(tmp_path, CUSTOMERS), [("c1", "a\rb")])


def test_resolves_columns_by_name_ignoring_order_and_case(tmp_path, read):
    text = '\ufeffCustomer_Zip_Code_Prefix,note,CUSTOMER_ID\r\n01234,"two\r\nlines",c1\r\n\r\n,,c2'
    (tmp_path / "export.csv").write_bytes(text.encode())
    df = read(tmp_path / "export.csv", CUSTOMERS)
    assert df.columns == ["customer_id", "customer_zip_code_prefix"]
    assert_same_rows(df, [("c1", "01234"), ("c2", None)])


@pytest.mark.parametrize(
    "files",
    [
        ["order_id,payment_value\no1,much\n"],
        ["order_id,payment_type\no1,voucher\norder_id,payment_type\n"],
        ["order_id,ORDER_ID\no1,o2\n"],
        ["\n"],
        ["order_id,payment_type\no1,voucher\n", "payment_type,order_id\nvoucher,o2\n"],
        ['order_id,payment_type\no1,"a\nb"\n', "payment_type,order_id\nvoucher,o2\n"],
    ],
)
def test_rejects_invalid_values_and_headers(tmp_path, read, files):
    for i, text in enumerate(files):
        (tmp_path / f"{i}.csv").write_text(text)
    with pytest.raises(MalformedCsvError):
        read(tmp_path, PAYMENTS).collect()


@pytest.mark.parametrize(
    ("record", "fault"),
    [
        ("c2,Rio, Centro,RJ", "not 3 fields in: c2,Rio"),
        ("c2,Rio", "not 3 fields in: c2,Rio"),
        ('c2,"Rio,RJ', "opened in line 20003 is never closed"),
    ],
)
def test_rejects_malformed_record_despite_column_pruning(tmp_path, read, record, fault):
    text = f"customer_id,customer_city,customer_state\nc1,Natal,RN\n{NEWLINE_PADDING}{record}\n{NEWLINE_PADDING}c3,Rio,RJ\n"
    (tmp_path / "export.csv").write_text(text)
    with pytest.raises(MalformedCsvError, match=fault):
        read(tmp_path, CUSTOMERS.only("customer_id", "customer_state"))


def test_handles_leading_blank_lines_and_quotes_in_unquoted_fields(tmp_path, read):
    text = f'review_id,review_comment_title\nr1,5" nails\nr2,"a{NEWLINE_PADDING}r9,b{NEWLINE_PADDING}c"\nr3,6" nails'
    (tmp_path / "export.csv").write_text(NEWLINE_PADDING + text)
    expected = [
        ("r1", '5" nails'),
        ("r2", f"a{NEWLINE_PADDING}r9,b{NEWLINE_PADDING}c"),
        ("r3", '6" nails'),
    ]
    assert_same_rows(read(tmp_path, REVIEWS), expected)


def test_single_file_is_parsed_in_parallel_and_materialized(spark, tmp_path):
    csv_path = tmp_path / "export.csv"
    csv_path.write_text("customer_id\n" + "".join(f"c{n}\n" for n in range(5000)))
    with settings(spark, {MAX_PARTITION_BYTES_KEY: "4k"}):
        df = read_csv(spark, str(csv_path), CUSTOMERS.schema)
    csv_path.unlink()
    assert len(df.inputFiles()) > 5 and df.distinct().count() == 5000


@pytest.mark.parametrize("expect_line_breaks", [False, True])
def test_intermediate_copies_are_smaller_than_source(
    spark, tmp_path, expect_line_breaks
):
    csv_path = tmp_path / "export.csv"
    num_copies = 2 if expect_line_breaks else 1
    records = (f"{hex_id(n)},{hex_id(-n)}\n" for n in range(20_000))
    csv_path.write_text("review_id,order_id\n" + "".join(records))
    with data_moved(spark) as metrics:
        assert (
            read_csv(spark, str(csv_path), REVIEWS.schema, expect_line_breaks).count()
            == 20_000
        )
    assert 0 < metrics["written_bytes"] < 0.7 * num_copies * csv_path.stat().st_size


def test_schema_inference_detects_types_but_drops_leading_zeros(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        'zip,price,day,note\n01234,1.5,2024-02-29,"a\nb"\n'
    )
    df = infer_csv(spark, str(tmp_path))
    assert [type_name for _, type_name in df.dtypes] == [
        "int",
        "double",
        "date",
        "string",
    ]
    assert_same_rows(df.select("zip", "note"), [(1234, "a\nb")])
