"""Decontamination tests using synthetic benchmark questions and contaminated documents."""

import pytest

from tallyworks.llm import decontamination, jobs
from tallyworks.llm.decontamination import drop_contaminated, detect_contamination
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    make_random_text,
    read_sample_rows,
)

QUESTION_TEMPLATE = (
    "{0} buys {2} {4} of apples at the market and gives some of them to {1} on the way home. "
    "If {5} keeps {3} {4} for baking a cake, how much is left for {6} to carry?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Anna", "Omar", 12, 5, "kg", "Anna", "Omar")
# Every n-gram window in this template contains at least one slot.
TRADE_TEMPLATE = "Once {0} sold a horse to {1}, who then lent it back to {2} so that the father of {3} could ride home with {4}."
NUMERIC_TABLE_TEXT = "totals 1 2 3 4 5 6 7 8 9 10 11 12 13 14"
BENCHMARK_ITEMS = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, "Name the longest river in Africa"),
    (3, "Say yes"),
    (4, None),
    (5, ""),
    (6, NUMERIC_TABLE_TEXT),
]
BENCHMARK_ITEMS += [
    (7, "一个人每天走五公里一周以后他一共走了多远"),
    (None, make_random_text(5, 20)),
]
BENCHMARK_ITEMS += [(8, TRADE_TEMPLATE.format("Anna", "Omar", "Anna", "Omar", "Anna"))]

# (document text, expected benchmark item IDs, whether slot values were changed)
CASES = [
    (
        f"{make_random_text(1, 50)}\n{BENCHMARK_ITEM} {make_random_text(2, 50)}",
        [1],
        False,
    ),
    (BENCHMARK_ITEM.upper(), [1], False),
    (BENCHMARK_ITEM.lower().replace(",", "").replace(" ", "!!\n"), [1], False),
    (f"{make_random_text(3, 30_000)} {BENCHMARK_ITEM}", [1], False),
    (f"{BENCHMARK_ITEM} " * 300 + "name the longest river in africa?", [1, 2], False),
    (BENCHMARK_ITEM.replace(" on the way", " later on the long way"), [1], False),
    (" ".join(BENCHMARK_ITEM.split()[:13]), [1], False),
    (
        QUESTION_TEMPLATE.format(
            "Ben", "Lucia", "1,200.5", "seven", "pounds", "Ben", "Lucia"
        ),
        [1],
        True,
    ),
    (QUESTION_TEMPLATE.format("Ben", "Lucia", 3, 2, "kg", "Carl", "Dora"), [1], False),
    (TRADE_TEMPLATE.format("Ben", "Lucia", "Ben", "Lucia", "Ben"), [8], True),
    (TRADE_TEMPLATE.format("Ben", "Lucia", "Carl", "Dora", "Ben"), [], False),
    (TRADE_TEMPLATE.format("Ben", "Lucia", "Lucia", "Ben", "Ben"), [], False),
    (TRADE_TEMPLATE.format(*["Ben"] * 5), [], False),
    (" ".join(BENCHMARK_ITEM.split()[:12]), [], False),
    ("Please say yes to the longest river", [], False),
    (f"see the {NUMERIC_TABLE_TEXT}", [6], False),
    ("totals " + " ".join(map(str, range(20, 40))), [], False),
    ("问题：一个人每天走五公里，一周以后他一共走了多远？", [7], False),
]
DOCUMENT_ROWS = [*enumerate(text for text, _, _ in CASES), *make_edge_case_documents()]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string")


@pytest.mark.parametrize("broadcast", [True, False])
def test_detects_contamination_only_with_consistent_slot_values(
    spark, strict_spark, monkeypatch, broadcast
):
    session = spark if broadcast else strict_spark
    if not broadcast:
        monkeypatch.setattr(decontamination, "_BROADCAST_BYTES", 0)
    result_df = detect_contamination(
        make_documents_df(session, DOCUMENT_ROWS),
        session.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string"),
    )
    expected = [
        (doc_id, bool(item_ids), item_ids, values_changed)
        for doc_id, (_, item_ids, values_changed) in enumerate(CASES)
    ]
    expected += [(doc_id, False, [], False) for doc_id, _ in make_edge_case_documents()]
    assert sort_rows(result_df.drop("coverage").collect()) == sort_rows(expected)


@pytest.mark.parametrize("broadcast", [True, False])
def test_detects_short_questions_with_many_slots_but_not_numeric_tables(
    spark, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(decontamination, "_BROADCAST_BYTES", 0)
    items = [
        (1, "Anna drives 120 km in 2 hours. What is her speed?"),
        (2, "Tom buys 3 kg at $2 and 5 kg at $4. What does Tom pay?"),
        (3, "What is the mean of 3, 5, 7, 9, 11, 13, 15, 17, 19, 21?"),
        (
            4,
            "Anna has 3, Ben has 4, Carl has 5, Dora has 6, Ed has 7, Fay has 8. Who has most?",
        ),
        (5, NUMERIC_TABLE_TEXT),
    ]
    cases = [
        ("Anna drives 90 km in 3 hours. What is her speed?", [1], True),
        (
            f"{make_random_text(1, 9)} Ben buys 6 lb at €3 and 7 lb at €9. What does Ben pay? {make_random_text(2, 9)}",
            [2],
            True,
        ),
        ("Ben buys 6 lb at €3 and 7 oz at £9. What does Carl pay?", [], False),
        ("What is the mean of 2, 4, 6, 8, 10, 12, 14, 16, 18, 20?", [3], True),
        # When shifted by a few tokens, this item matches its own template with different slot values.
        (items[3][1], [4], False),
        (
            f"{items[0][1]} Lucia drives 90 miles in 3 days. What is her speed?",
            [1],
            True,
        ),
        ("totals " + " ".join(map(str, range(30, 90))), [], False),
        ("mean of " + " ".join(map(str, range(30, 90))), [], False),
    ]
    docs_df = make_documents_df(spark, list(enumerate(text for text, _, _ in cases)))
    result_df = detect_contamination(
        docs_df, spark.createDataFrame(items, "item_id bigint, text string")
    )
    expected = [
        (i, bool(item_ids), item_ids, float(bool(item_ids)), values_changed)
        for i, (_, item_ids, values_changed) in enumerate(cases)
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_drops_only_contaminated_rows_when_ids_are_duplicate_or_null(spark, benchmark):
    clean_rows = [(1, "clean"), (None, "clean"), *make_edge_case_documents()]
    docs_df = make_documents_df(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (2, make_random_text(5, 20)),
            *clean_rows,
        ],
    )
    assert sort_rows(drop_contaminated(docs_df, benchmark).collect()) == sort_rows(
        make_documents_df(spark, clean_rows).collect()
    )


def test_handles_empty_corpus_or_benchmark(spark, benchmark):
    assert detect_contamination(make_documents_df(spark, []), benchmark).count() == 0
    result_df = detect_contamination(
        make_documents_df(spark, [(1, BENCHMARK_ITEM)]), benchmark.limit(0)
    )
    assert result_df.collect() == [(1, False, [], 0, False)]


def test_flags_only_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        text.upper() for (text,) in read_sample_rows(sample_dir, "benchmark", "text")
    ]
    documents = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = {
        doc_id
        for doc_id, text in documents
        if any(item in text.upper() for item in items)
    }
    actual = {
        row.doc_id
        for row in jobs.benchmark_leaks(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }
    assert expected and actual == expected
