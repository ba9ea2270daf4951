"""Pipeline that filters, deduplicates, decontaminates and tokenizes raw documents for training.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the directory
containing the `documents`, `labels` and `benchmark` tables. All stages but the last return the columns of `docs`.
Empty input yields empty output, and columns other than `doc_id`, `text` and `n_chars` pass through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import decontamination, line_dedup, simhash, toxicity
from tallyworks.llm.documents import read_corpus_table, get_tokenizer_path
from tallyworks.llm.jobs import SENTENCE_PIECE_MODEL
from tallyworks.llm.sentence_pieces import SentencePieceCodec
from tallyworks.llm.staging import stage


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a toxicity model on the labels and drop documents scoring >= 0.5. Null and empty texts score as neutral."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(
        ~toxicity.is_held_out(F.col("doc_id"))
    )
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence. Emptied rows are retained; null text stays null."""
    deduped = line_dedup.remove_repeated_lines(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per SimHash group. Null, empty and emptied texts form a single group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are retained."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and `round_trip` per row. Ids are empty or null when the text is."""
    return SentencePieceCodec(
        get_tokenizer_path(SENTENCE_PIECE_MODEL)
    ).encode_and_check(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs
