import hashlib
import random
import re

from martsmith.llm.decontamination import contamination, drop_contaminated
from martsmith.llm.positional_index import build_postings, find_phrases
from martsmith.llm.queries import benchmark_contamination
from tests.llm.support import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    read_parquet_rows,
    table,
    make_dirty_df,
)
from tests.support import data_dir, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> tuple[str, ...]:
    lowered = (text or "").translate(ASCII_LOWER)
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(texts: dict, items: list[tuple], width: int = 10) -> dict:
    """Return the word count, matched positions and matched benchmark item IDs for each document."""
    ngram_index: dict[tuple, set] = {}
    for item_id, item_tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(item_tokens) - width + 1, bool(item_tokens))):
            ngram_index.setdefault(item_tokens[start : start + width], set()).add(
                item_id
            )
    report = {}
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, doc_tokens in (
        (doc_id, tokenize(text)) for doc_id, text in texts.items()
    ):
        matched_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(doc_tokens) - size + 1):
                if item_ids := ngram_index.get(doc_tokens[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        report[doc_id] = len(doc_tokens), matched_positions, matched_ids - {None}
    return report


def test_sample_corpus_report_matches_brute_force(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows("sf0.01", "documents")
    }
    items = [
        (row["item_id"], row["text"])
        for row in read_parquet_rows("sf0.01", "benchmark")
    ]
    expected = []
    for doc_id, (
        num_words,
        matched_positions,
        matched_ids,
    ) in brute_force_contamination(texts, items).items():
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                num_words,
                len(matched_positions),
                len(matched_ids),
                digest,
                bool(matched_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert collect_sorted_rows(
        benchmark_contamination(spark, data_dir("sf0.01"))
    ) == collect_sorted_rows(expected)


def test_dense_overlaps_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    texts = [" ".join(generate_words(rng, rng.randrange(60), 4)) for _ in range(40)]
    texts += [*EDGE_CASE_TEXTS, "É é", "A-a,A a", "z " * 50_000 + "the END"]
    items = [
        (n, " ".join(generate_words(rng, rng.randrange(3, 8), 4))) for n in range(8)
    ]
    items += [
        items[0],
        (10, items[1][1]),
        (11, None),
        (12, "?!"),
        (13, "é"),
        (14, "a a a a a"),
    ]
    items += [(None, "x"), (14, "The end.")]
    report = contamination(
        make_dirty_df(create_documents_df(spark, texts)),
        table(spark, ITEMS_SCHEMA, items),
        4,
    ).collect()
    actual = {
        row.doc_id: (
            row.n_words,
            {n for span in row.spans for n in range(*span)},
            {*row.item_ids},
        )
        for row in report
    }
    assert len(report) == len(texts) and actual == brute_force_contamination(
        dict(enumerate(texts)), items, 4
    )
    assert all(row.n_hit == len(actual[row.doc_id][1]) for row in report)


def test_drop_contaminated_matches_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "One, two: THREE",
        "one two four",
        "z " * 5_000 + "no id",
    ]
    items = [(1, "one two three"), (None, "no id"), (2, None)]
    reference_report = brute_force_contamination(dict(enumerate(texts)), items)
    clean_df = drop_contaminated(
        create_documents_df(spark, texts), table(spark, ITEMS_SCHEMA, items)
    )
    expected = [
        (doc_id, texts[doc_id])
        for doc_id, (_, matched_positions, _) in reference_report.items()
        if not matched_positions
    ]
    assert len(expected) == len(texts) - 2 and collect_sorted_rows(
        clean_df
    ) == collect_sorted_rows(expected)


def test_phrase_slop_allows_inserted_and_swapped_words(spark):
    texts = [
        "rare a b c",
        "rare a x b c",
        "x rare a c b",
        "rare a x x b c",
        "a b c a b c a b c",
    ]
    postings_df = build_postings(create_documents_df(spark, texts))
    phrases_df = table(
        spark, "phrase_id long, words array<string>", [(7, texts[0].split())]
    )
    assert collect_sorted_rows(find_phrases(postings_df, phrases_df)) == [(0, 7, 0)]
    assert collect_sorted_rows(find_phrases(postings_df, phrases_df, slop=1)) == [
        (0, 7, 0),
        (1, 7, 0),
        (2, 7, 1),
    ]


def test_empty_tables(spark):
    docs_df = create_documents_df(spark, ["some text"])
    items_df = table(spark, ITEMS_SCHEMA, [(1, "some text")])
    assert contamination(docs_df.limit(0), items_df).collect() == []
    assert collect_sorted_rows(drop_contaminated(docs_df, items_df.limit(0))) == [
        (0, "some text")
    ]
