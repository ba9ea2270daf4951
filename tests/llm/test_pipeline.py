"""The documents, insults and benchmark items in these tests are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tallyworks.llm import jobs
from tallyworks.llm.documents import get_tokenizer_path
from tallyworks.llm.staging import stage
from tests.llm.corpus import (
    make_documents_table,
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    make_random_text,
)

BENCHMARK_ITEM = make_random_text(-1, 25)


def write_inputs(data_dir, rows, labels):
    pq.write_table(make_documents_table(rows), data_dir / "documents.parquet")
    label_columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "toxic": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(label_columns), data_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [(i, make_random_text(i, 40)) for i in range(2, 200)]
    toxic_rows = [
        (i, " dunce ".join(make_random_text(1000 * i + part, 12) for part in range(4)))
        for i in range(200, 240)
    ]
    long_text = make_random_text(500, 600)
    injected_rows = [
        (300, f"{make_random_text(300, 20)}\n{clean_rows[0][1]}!"),
        (301, long_text),
        # Same words with different line breaks, which only document-level deduplication can detect.
        (
            302,
            "\n".join(
                " ".join(long_text.split()[i : i + 20]) for i in range(0, 600, 20)
            ),
        ),
        (303, f"{make_random_text(303, 30)} {BENCHMARK_ITEM}"),
    ]
    rows = clean_rows + toxic_rows + injected_rows + make_edge_case_documents()
    data_dir = write_inputs(
        tmp_path, [], {doc_id: int(doc_id >= 200) for doc_id in range(2, 230)}
    )

    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    results = {}
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        result_df = stage(stage_fn(spark, docs_df, data_dir), name)
        assert (
            result_df.dtypes == docs_df.dtypes
            and result_df.filter("NOT n_chars <=> length(text)").isEmpty()
        )
        docs_df, results[name] = result_df, sort_rows(
            result_df.select("doc_id", "text").collect()
        )

    expected = [row for row in rows if row not in toxic_rows]
    assert results["toxicity"] == sort_rows(expected)
    expected[expected.index(injected_rows[0])] = (300, make_random_text(300, 20))
    assert results["line_dedup"] == sort_rows(expected)
    expected = {row for row in expected if (row[1] or "").strip()} - {
        injected_rows[2]
    } | {(9000, None)}
    assert results["simhash_near_dedup"] == sort_rows(expected)
    expected -= {injected_rows[3]}
    assert results["benchmark_decontamination"] == sort_rows(expected)

    tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(jobs.SENTENCE_PIECE_MODEL)
    )
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).select(
        "doc_id", "token_ids", "round_trip"
    )
    assert sort_rows(encoded_df.collect()) == sort_rows(
        (i, text and tokenizer.encode(text), True) for i, text in expected
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(tmp_path, [], {})).count() == 0
