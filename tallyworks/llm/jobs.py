"""Jobs that run the corpus operators with production settings on the tables in an input directory.

The tables are `documents` (doc_id, text), `labels` (doc_id, toxic), `benchmark` (item_id, text) and
`pages` (page_id, url). Tokenizer files are looked up in `$TOKENIZER_DIR` unless a path is given.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import (
    decontamination,
    fingerprints,
    line_dedup,
    pii,
    sharding,
    simhash,
    token_shards,
    toxicity,
)
from tallyworks.llm.documents import read_corpus_table, get_tokenizer_path
from tallyworks.llm.sentence_pieces import SentencePieceCodec
from tallyworks.llm.url_filter import apply_url_rules
from tallyworks.workspace import resolve_output_folder

# Default (verdict, host, path) rules, used when no rules file is given.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
# PII types included in the counts and digest, so that runs stay comparable as new types are added.
BASE_KINDS = ("email", "ip", "card", "phone")
SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items in each document, whether verbatim or with substituted numbers, names or units."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.detect_contamination(docs, benchmark)


def url_verdicts(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Allow or block each page by its longest matching URL rule. Rules files are Parquet (verdict, host, path)."""
    if rules_path:
        rules = spark.read.parquet(rules_path)
    else:
        default_rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
        rules = (
            spark.range(0, 1, 1, 1)
            .select(F.inline(default_rules))
            .toDF("verdict", "host", "path")
        )
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines across documents, keeping the first occurrence."""
    return line_dedup.deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The `held_out` split (one fifth) is excluded from model training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = toxicity.is_held_out(F.col("doc_id"))
    scores = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, labels.filter(~held_out))
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token ids and check that they round-trip to the original text."""
    codec = SentencePieceCodec(model_path or get_tokenizer_path(SENTENCE_PIECE_MODEL))
    return codec.encode_and_check(read_corpus_table(spark, data_dir, "documents"))


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranks_path: str | None = None,
    key: str = "epoch-0",
) -> DataFrame:
    """Write the corpus as binary token shards, in an order determined by `key`, and return the shard index."""
    docs = read_corpus_table(spark, data_dir, "documents")
    shards_dir = f"{resolve_output_folder(spark, output_dir)}/token_shards"
    return token_shards.write_token_shards(
        docs, ranks_path or get_tokenizer_path(BYTE_PAIR_RANKS), shards_dir, key
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, co-locating identical texts.

    `law` names the balancing metric. `grown_shard` is null because adding a shard requires a full reassignment.
    """
    assignments = sharding.shard_documents(
        read_corpus_table(spark, data_dir, "documents"), shards
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as `kind:start:end`, with counts and a digest for the base PII types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return pii.detect_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose SimHash fingerprints are within a Hamming distance of 2."""
    groups = simhash.group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 128-byte MinHash fingerprint per document for estimating Jaccard similarity."""
    return fingerprints.fingerprint_documents(
        read_corpus_table(spark, data_dir, "documents")
    )
