"""Detect benchmark items in training documents, even when numbers, names or units have been substituted.

Both sides are tokenized, and numbers, names and units are replaced with typed placeholders (slots) to form a
template. Sliding windows over the templates and the raw tokens are hashed and joined. Windows that match at
the same offset form an alignment. An alignment counts in full only if its slot values map consistently (every
"Anna" in the item is "Ben" in the document) and it matches enough literal tokens to distinguish it from a
table of values; otherwise only its exactly matching windows count.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.documents import (
    document_key,
    select_id_and_text,
    wrap_with_document_key,
)
from tallyworks.llm.staging import stage
from tallyworks.operators.joins import skew_safe_join

# English numerals.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()
# Units of length, mass, volume, time, currency and ratio. Each also matches with a plural "s" suffix.
UNIT_WORDS = """
    mm cm m km meter metre kilometer kilometre inch inches foot feet ft yard mile mph
    mg g kg gram kilogram ounce oz pound lb ton tonne ml liter litre cup pint quart gallon
    second sec minute min hour hr day week month year $ € £ ¥ cent dollar euro yen % percent ° degree
""".split()
# Common sentence-initial English words, which are not treated as names when capitalized.
OPENING_WORDS = """
    a after all an and are as at before but by calculate each every find for from given he her his how i if in is it
    its of on she so suppose that the their then there these they this to we what when where which who why with you
""".split()

NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"

# Matches words, numbers, unit symbols, and single characters from scripts written without spaces.
_TOKEN = r"[a-z[\p{L}\p{M}&&[^぀-鿿]]]++|\p{N}++(?:[.,]\p{N}++)*+|[$€£¥%°぀-鿿]"
# Broadcast threshold for the index, whose size is estimated as its text bytes plus 16 bytes per token.
_BROADCAST_BYTES = 64 << 20
# Number of consecutive windows that share a core n-gram. If no item contains the core, all of them are pruned.
_WINDOWS_PER_CORE = 4


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Attributes:
        window: window size in tokens. A shorter item forms a single window.
        min_tokens: minimum number of item tokens the windows must cover. Shorter items must be fully covered.
        min_item_tokens: minimum item length. Shorter items are skipped because they could match by chance.
        min_consistency: minimum slot consistency of an alignment: the smaller of the two sides' distinct value
            counts, divided by the number of distinct (item, document) value pairs. A one-to-one mapping scores 1.
        min_literal_tokens: minimum number of non-slot tokens an alignment must match before its slot values may
            differ. With fewer, its template would match any table of numbers or list of names.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 5
    min_consistency: float = 0.9
    min_literal_tokens: int = 3


def tokenize_with_template(rows: DataFrame, key: Column | str) -> DataFrame:
    """Return `key`, the case-folded `tokens` of `text`, and a `template` with slots replaced by placeholders."""

    def to_template_token(raw_token: Column, token: Column) -> Column:
        is_capitalized = token.startswith(F.substring(raw_token, 1, 1)) & (
            raw_token != token
        )
        return (
            F.when(token.between("0", ":") | _is_one_of(token, NUMBER_WORDS), NUMBER)
            .when(
                _is_one_of(
                    token,
                    [word + suffix for word in UNIT_WORDS for suffix in ("", "s")],
                ),
                UNIT,
            )
            .when(is_capitalized & ~_is_one_of(token, OPENING_WORDS), NAME)
            .otherwise(token)
        )

    tokenized = rows.select(
        key, F.regexp_extract_all("text", F.lit(_TOKEN), 0).alias("written")
    )
    normalized = tokenized.withColumn(
        "tokens", F.transform("written", lambda token: F.upper(token))
    )
    return normalized.withColumn(
        "template", F.zip_with("written", "tokens", to_template_token)
    ).drop("written")


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Report which `benchmark` items `(item_id, text)` appear in each row of `docs`.

    Returns `doc_id`, `contaminated`, sorted `item_ids`, `coverage` (the highest fraction of any item's tokens
    matched) and `reparameterised` (whether a match has different slot values from its item). Case, punctuation
    and whitespace are ignored. Null and empty texts on either side never match. Duplicate documents and null
    ids each produce an output row. Items with the same id but different texts are matched separately.
    """
    contaminated = _find_contaminated_docs(docs, benchmark, config)
    joined = skew_safe_join(
        stage(docs.select(document_key()), "document-keys"),
        contaminated,
        "document",
        "left",
    )
    return joined.select(
        "document.doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows of `docs` flagged by `detect_contamination`, leaving the rest unchanged."""
    contaminated_keys = _find_contaminated_docs(docs, benchmark, config).select(
        "document"
    )
    return (
        wrap_with_document_key(docs)
        .join(contaminated_keys, "document", "left_anti")
        .select("row.*")
    )


def _is_one_of(token: Column, words: list[str]) -> Column:
    return token.isin([word.upper() for word in words])


def _is_placeholder(entry: Column) -> Column:
    return entry.isin(NUMBER, UNIT, NAME)


def _slice_window(column: str) -> Column:
    return F.slice(column, F.col("start"), F.col("width"))


def _explode_views(tokenized: DataFrame) -> DataFrame:
    """Explode each text into a token `view` and a template `view`. `last` is the final window's start position."""
    views = tokenized.select(
        "*", F.posexplode(F.array("tokens", "template")).alias("view_no", "view")
    )
    return views.withColumn("last", F.size("view") - F.col("width") + 1)


def _explode_positions(first: Column, last: Column, step: int = 1) -> Column:
    return F.explode(F.when(first <= last, F.sequence(first, last, F.lit(step))))


def _stride(config: ContaminationConfig) -> int:
    return max(1, min(_WINDOWS_PER_CORE, config.window, config.min_item_tokens))


def _core_key(start: Column, config: ContaminationConfig) -> Column:
    """Hash the core n-gram shared by the windows that begin at `start` or less than one stride before it."""
    return F.xxhash64(F.slice("view", start, F.col("width") - _stride(config) + 1))


def _build_item_index(benchmark: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Index the windows of all items. Windows without slots are identical in both views and are indexed once."""
    item_key = F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item")
    items = stage(
        tokenize_with_template(
            benchmark.select("item_id", "text").distinct(), item_key
        ),
        "items",
    )
    items = items.withColumn("length", F.size("tokens")).filter(
        F.col("length") >= max(config.min_item_tokens, 1)
    )
    windows = _explode_views(
        items.withColumn("width", F.least("length", F.lit(config.window)))
    )
    windows = windows.withColumn("start", _explode_positions(F.lit(1), F.col("last")))
    return windows.filter(
        (F.col("view_no") == 0) | F.exists(_slice_window("template"), _is_placeholder)
    ).select(
        F.xxhash64(_slice_window("view")).alias("key"),
        F.array(
            *(_core_key(F.col("start") + i, config) for i in range(_stride(config)))
        ).alias("cores"),
        "item",
        "length",
        F.col("start").alias("item_start"),
        _slice_window("tokens").alias("expected"),
        F.transform(_slice_window("template"), _is_placeholder).alias("is_slot"),
    )


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    index = stage(_build_item_index(benchmark, config), "item-windows")
    row_bytes = F.octet_length(F.array_join("expected", "")) + 16 * F.size("expected")
    widths, index_bytes = index.agg(
        F.collect_set(F.size("expected")), F.sum(row_bytes)
    ).first()
    tokenized = tokenize_with_template(select_id_and_text(docs), document_key())
    views = _explode_views(
        tokenized.withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
    )
    window_cols = (
        F.xxhash64(_slice_window("view")).alias("key"),
        "document",
        "start",
        _slice_window("tokens").alias("found"),
    )
    if (index_bytes or 0) > _BROADCAST_BYTES:
        windows = views.withColumn("start", _explode_positions(F.lit(1), F.col("last")))
        return skew_safe_join(
            windows.select(*window_cols), index, "key", spread_by="document"
        )

    stride = _stride(config)
    core_start = F.col("core")
    item_cores = F.broadcast(index.select(F.explode("cores").alias("known")).distinct())
    cores = views.withColumn(
        "core", _explode_positions(F.lit(stride), F.col("last") + stride - 1, stride)
    )
    cores = cores.join(
        item_cores, _core_key(core_start, config) == F.col("known"), "left_semi"
    )
    windows = cores.withColumn(
        "start",
        _explode_positions(core_start - stride + 1, F.least(core_start, "last")),
    )
    return windows.select(*window_cols).join(F.broadcast(index), "key")


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return one row per contaminated document. Each group's aggregation state is bounded by its text lengths."""

    def union_agg(arrays: Column | str) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(arrays)))

    def to_doc_positions(item_positions: str) -> Column:
        return F.transform(item_positions, lambda position: position + F.col("shift"))

    positions = F.sequence("item_start", F.col("item_start") + F.size("expected") - 1)
    slot_pairs = F.filter(
        F.arrays_zip("expected", "found", "is_slot"), lambda token: token["is_slot"]
    )
    offset = (F.col("start") - F.col("item_start")).alias("shift")
    alignments = _find_matching_windows(docs, benchmark, config).groupBy(
        "document", "item", "length", offset
    )
    alignments = alignments.agg(
        union_agg(positions).alias("places"),
        union_agg(F.when(F.col("found") == F.col("expected"), positions)).alias(
            "verbatim_places"
        ),
        union_agg(F.filter(positions, lambda _, i: ~F.col("is_slot")[i])).alias(
            "literal_places"
        ),
        union_agg(slot_pairs).alias("fillings"),
    )

    distinct_count = F.least(
        *(
            F.size(F.array_distinct(f"fillings.{side}"))
            for side in ("expected", "found")
        )
    )
    is_consistent = distinct_count >= config.min_consistency * F.size("fillings")
    is_accepted = is_consistent & (
        F.size("literal_places") >= config.min_literal_tokens
    )
    covered_positions = F.when(is_accepted, F.col("places")).otherwise(
        F.col("verbatim_places")
    )
    is_changed = is_accepted & (F.col("fillings.expected") != F.col("fillings.found"))
    # A repetitive item also aligns with its exact copy at other offsets, which must not count as a substitution.
    changed_positions = F.array_except(
        union_agg(F.when(is_changed, to_doc_positions("places"))),
        union_agg(to_doc_positions("verbatim_places")),
    )
    per_item = alignments.groupBy("document", "item", "length").agg(
        F.size(union_agg(covered_positions)).alias("covered"),
        (F.size(changed_positions) > 0).alias("changed"),
    )
    matches = per_item.filter(
        F.col("covered") >= F.least("length", F.lit(config.min_tokens))
    )
    per_document = matches.groupBy("document").agg(
        F.sort_array(F.collect_set("item.item_id")).alias("item_ids"),
        F.max(F.col("covered") / F.col("length")).alias("coverage"),
        F.bool_or("changed").alias("reparameterised"),
    )
    return stage(per_document, "leaks")
