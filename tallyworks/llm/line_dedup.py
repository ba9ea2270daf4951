"""Corpus-wide exact and near-duplicate line removal. No Python runs on the executors.

1. Deduplicate identical lines, compute a MinHash signature over each line's character shingles, and split
   it into LSH bands.
2. Verify every line in an LSH bucket against the bucket's most frequent line (the pivot), and cluster the
   matches with union-find. This resolves pairs and large groups of near-duplicates in linear time.
3. Buckets that still span several clusters may contain more matches. Small buckets are verified pairwise
   across clusters. Large buckets use a prefix filter to generate candidate pairs that share sufficiently
   rare shingles, which has no false negatives and avoids enumerating all pairs.
4. Keep only the first occurrence in each cluster.

Verification is exact. Shingle bitmaps prune the pairs that are provably below the threshold beforehand.
"""

import random
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.documents import document_key, wrap_with_document_key
from tallyworks.llm.expressions import array_literal, let
from tallyworks.llm.staging import setting, stage
from tallyworks.llm.union_find import find_roots, replace_with_roots
from tallyworks.operators.hot_keys import counted_key_splits, compute_hot_key_splits
from tallyworks.operators.joins import make_shared_skew_probes, skew_safe_join

_CHAR_BYTES = 2
# Lines are chunked before exploding, so that a shingle row never carries a long line.
_SHINGLES_PER_CHUNK = 256
# The top bits of a shingle's hash select its bin; the remaining bits rank it within the bin.
_BIN_BITS = 16
# For buckets with more lines than this, the prefix filter is cheaper than pairwise verification.
_LARGE_BUCKET_THRESHOLD = 16
_BITMAP_WORDS = 32
# Fraction of lines sampled to detect hot buckets. Affects only how work is distributed, never the result.
_LINE_SAMPLE_FRACTION = 0.1
_EPSILON = 1e-9
# Hashes rarely repeat, so Parquet would build a dictionary only to discard it.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}
_SPLIT_AGGREGATE_FUNC_CONF = "spark.sql.codegen.aggregate.splitAggregateFunc.enabled"


@dataclass(frozen=True)
class LineDedupConfig:
    """Matching settings: lines are duplicates if their shingle sets have Jaccard similarity >= `threshold`.

    Characters are UTF-16 code units, and a line shorter than a shingle counts as one shingle. With the default
    bands, a pair with similarity 0.8 becomes a candidate with probability 0.995, and one at 0.9 with 0.99998.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 10
    rows_per_band: int = 4


def deduplicate_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, and `removed_lines` (zero-based line numbers).

    Lines are split on line feeds and compared with spaces, tabs and carriage returns trimmed. Among lines that
    match directly or transitively, the first one in the smallest `doc_id` is kept (nulls sort first).
    Blank lines and null or empty texts are always preserved; a text with every line removed becomes empty.
    Rows with the same id and text count as one document: each gets an output row with the same result.
    """
    return _rewrite_documents(docs.select("doc_id", "text"), config).select(
        "row.doc_id", "text", "removed_lines"
    )


def remove_repeated_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return all rows and columns of `docs`, with `text` deduplicated as in `deduplicate_lines`."""
    rewritten = _rewrite_documents(docs, config)
    return rewritten.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _rewrite_documents(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    text = F.when(F.isnull("removed_lines"), F.col("row.text")).otherwise(
        let(F.split("row.text", "\n"), rebuild_text)
    )
    joined = wrap_with_document_key(docs).join(
        _find_lines_to_remove(docs, config).hint("shuffle_hash"), "document", "left"
    )
    return joined.select(
        "row",
        text.alias("text"),
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed_docs = docs.select(document_key(), "text")
    lines = keyed_docs.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.withColumn("line", _strip_whitespace(F.col("line"))).filter(
        "line != ''"
    )
    return lines.withColumn("line_id", F.xxhash64("line"))


def _strip_whitespace(line: Column) -> Column:
    """Trim whitespace only where needed, because trimming by a character list decodes the whole line."""
    needs_trim = F.lit(False)
    for character in " \t\r":
        needs_trim |= line.startswith(character) | line.endswith(character)
    return F.when(needs_trim, F.btrim(line, F.lit(" \t\r"))).otherwise(line)


def _find_lines_to_remove(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return `removed_lines` for each `document` that has lines to remove."""
    lines = _explode_lines(docs)
    distinct_lines = lines.groupBy("line_id").agg(
        F.first("line").alias("line"), F.count("*").alias("copies")
    )
    line_buckets = _materialize_sketches(
        _compute_lsh_buckets(distinct_lines, config), "line-bands"
    )
    members = stage(_find_candidate_buckets(line_buckets), "line-buckets")

    exact_duplicates = line_buckets.filter("copies > 1").select(
        "line_id", F.lit(False).alias("is_candidate")
    )
    possible_duplicates = exact_duplicates.union(members.select("line_id", F.lit(True)))
    possible_duplicates = possible_duplicates.groupBy("line_id").agg(
        F.bool_or("is_candidate").alias("is_candidate")
    )
    occurrences = lines.select(
        "line_id", F.struct("document", "line_no").alias("place")
    )
    probe = partial(counted_key_splits, line_buckets, F.xxhash64("line_id"), "copies")
    occurrences = stage(
        skew_safe_join(
            occurrences, possible_duplicates, "line_id", spread_by="place", probe=probe
        ),
        "suspect-places",
    )
    roots = _cluster_similar_lines(
        members,
        _lookup_line_texts(docs, occurrences.filter("is_candidate"), config),
        config,
    )

    occurrences = stage(
        replace_with_roots(
            occurrences.select(F.col("line_id").alias("root"), "place"),
            "root",
            roots,
            "place",
        ),
        "sets",
    )
    first_occurrences = occurrences.groupBy("root").agg(F.min("place").alias("first"))
    duplicates = skew_safe_join(
        occurrences, first_occurrences, "root", spread_by="place"
    ).filter("place != first")
    removed_lines = F.sort_array(F.collect_set("place.line_no")).alias("removed_lines")
    return stage(
        duplicates.groupBy("place.document").agg(removed_lines), "removed-lines"
    )


def _lookup_line_texts(
    docs: DataFrame, occurrences: DataFrame, config: LineDedupConfig
) -> DataFrame:
    """Look up the `line` for each `line_id` in the first document containing it, and join `_build_bitmaps` output."""
    first_occurrences = occurrences.groupBy("line_id").agg(
        F.min("place").alias("place")
    )
    line_refs = first_occurrences.groupBy("place.document").agg(
        F.collect_set(F.struct("line_id", "place.line_no")).alias("wanted")
    )
    source_docs = docs.select(document_key(), "text").join(
        line_refs.hint("shuffle_hash"), "document"
    )
    lines = source_docs.withColumn("lines", F.split("text", "\n")).select(
        "lines", F.inline("wanted")
    )
    lines = lines.select(
        "line_id", _strip_whitespace(F.col("lines")[F.col("line_no")]).alias("line")
    )
    lines = stage(lines.distinct(), "candidate-lines")
    return _materialize_sketches(
        lines.join(_build_bitmaps(lines, config), "line_id"), "line-bitmaps"
    )


def _materialize_sketches(sketches: DataFrame, stage_name: str) -> DataFrame:
    """Materialize the sketches with aggregate function splitting disabled in codegen.

    Each shingle updates only one of many aggregates, but by default Spark would call a method for all of them.
    """
    with setting(sketches.sparkSession, _SPLIT_AGGREGATE_FUNC_CONF, "false"):
        return stage(sketches, stage_name, **_NO_DICTIONARY_OPTIONS)


def _encode_fixed_width(line_col: str) -> Column:
    """Encode as UTF-16 code units for constant-time slicing; UTF-8 has to be scanned from the start."""
    return F.encode(line_col, "UTF-16LE")


def _last_shingle_start(encoded: Column, config: LineDedupConfig) -> Column:
    return F.greatest(
        F.length(encoded) - _CHAR_BYTES * config.shingle_chars + 1, F.lit(1)
    )


def _shingle_hash(encoded: Column, start: Column, config: LineDedupConfig) -> Column:
    return F.xxhash64(F.substring(encoded, start, _CHAR_BYTES * config.shingle_chars))


def _shingles(line_col: str, config: LineDedupConfig) -> Column:
    def hash_shingles(encoded: Column) -> Column:
        starts = F.sequence(
            F.lit(1), _last_shingle_start(encoded, config), F.lit(_CHAR_BYTES)
        )
        return F.transform(starts, lambda start: _shingle_hash(encoded, start, config))

    return let(_encode_fixed_width(line_col), hash_shingles)


def _explode_shingle_hashes(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Explode each `line` into one row per shingle, with its `hash` and the offset of the line's `last` shingle."""
    encoded = F.col("data")
    chunk_start = F.col("first")
    last_start = F.col("last")
    step = _CHAR_BYTES * _SHINGLES_PER_CHUNK
    df = lines.withColumn("data", F.coalesce(_encode_fixed_width("line"), F.lit(b"")))
    df = df.withColumn("last", _last_shingle_start(encoded, config))
    df = df.withColumn(
        "first", F.explode(F.sequence(F.lit(1), last_start, F.lit(step)))
    )
    df = df.withColumn(
        "piece",
        F.substring(
            encoded, chunk_start, step + _CHAR_BYTES * (config.shingle_chars - 1)
        ),
    )
    starts = F.sequence(
        F.lit(1), _last_shingle_start(F.col("piece"), config), F.lit(_CHAR_BYTES)
    )
    df = df.withColumn("start", F.explode(starts))
    return df.withColumn("hash", _shingle_hash(F.col("piece"), F.col("start"), config))


def _compute_lsh_buckets(
    distinct_lines: DataFrame, config: LineDedupConfig
) -> DataFrame:
    """Compute each line's LSH `buckets`. Lines are already partitioned by id, so shingles are never shuffled.

    Each shingle contributes to the minimum of a single bin (one-permutation MinHash, Li et al., 2012).
    """
    band_width = config.rows_per_band
    num_bins = config.bands * config.rows_per_band
    shingles = _explode_shingle_hashes(distinct_lines, config).selectExpr(
        "line_id",
        "copies",
        f"shiftright(shiftrightunsigned(hash, {64 - _BIN_BITS}) * {num_bins}, {_BIN_BITS}) AS bin",
        f"shiftleft(hash, {_BIN_BITS}) AS rank",
    )
    min_hashes = F.array(
        *(
            F.expr(f"min(rank) FILTER (WHERE bin = {bin_index})")
            for bin_index in range(num_bins)
        )
    )
    lines = shingles.groupBy("line_id", "copies").agg(min_hashes.alias("minima"))
    signature = F.when(
        F.exists("minima", F.isnull), _densify_signature(F.col("minima"), num_bins)
    ).otherwise(F.col("minima"))
    buckets = (
        F.xxhash64(F.lit(start), F.slice("signature", start, band_width))
        for start in range(1, num_bins + 1, band_width)
    )
    return lines.withColumn("signature", signature).select(
        "line_id", "copies", F.array(*buckets).alias("buckets")
    )


def _densify_signature(min_hashes: Column, num_bins: int) -> Column:
    """Fill each empty bin from the first non-empty bin along a fixed sequence of random offsets.

    The probability that two lines agree in a bin still equals their similarity. All bins use the same offsets,
    so a short line's few shingles are reused about equally often, and its bands do not fail together.
    """
    offsets = random.Random(0).sample(range(1, num_bins), num_bins - 1)
    return F.transform(
        min_hashes,
        lambda value, i: F.coalesce(
            value, *(min_hashes[(i + offset) % num_bins] for offset in offsets)
        ),
    )


def _build_bitmaps(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return each `line_id` with its `length` in shingles and a `bitmap` in which each shingle sets one bit."""
    shingles = _explode_shingle_hashes(lines, config).selectExpr(
        "line_id",
        f"last div {_CHAR_BYTES} + 1 AS length",
        f"shiftright(hash, 6) & {_BITMAP_WORDS - 1} AS word",
        "shiftleft(1L, int(hash & 63)) AS bit",
    )
    words = (
        F.expr(f"bit_or(bit) FILTER (WHERE word = {word_index})")
        for word_index in range(_BITMAP_WORDS)
    )
    return shingles.groupBy("line_id", "length").agg(
        F.array(*map(F.zeroifnull, words)).alias("bitmap")
    )


def _jaccard_upper_bound() -> Column:
    """Return an upper bound on the similarity of `a` and `b` from their lengths and bitmaps (Sandes et al., 2017).

    Each bit set in only one of the bitmaps implies a shingle that is missing from the other line.
    """
    hamming_distance = F.expr(
        " + ".join(
            f"bit_count(bitmap_a[{i}] ^ bitmap_b[{i}])" for i in range(_BITMAP_WORDS)
        )
    )
    return 2 / (1 + hamming_distance / (F.col("length_a") + F.col("length_b"))) - 1


def _find_candidate_buckets(line_buckets: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple lines. Hot buckets, detected by sampling, skip the shuffle."""
    members = line_buckets.select(
        F.explode("buckets").alias("bucket"), "line_id", "copies"
    )
    sampled_buckets = line_buckets.sample(_LINE_SAMPLE_FRACTION, seed=1).select(
        F.explode("buckets").alias("bucket")
    )
    is_hot = F.col("bucket").isin(
        list(compute_hot_key_splits(sampled_buckets, F.col("bucket")))
    )
    with_counts = members.filter(~is_hot).withColumn(
        "lines", F.count("*").over(Window.partitionBy("bucket"))
    )
    return with_counts.filter("lines > 1").drop("lines").union(members.filter(is_hot))


def _cluster_similar_lines(
    members: DataFrame, line_texts: DataFrame, config: LineDedupConfig
) -> DataFrame:
    """Return a `(node, root)` cluster assignment for each line that has a near-duplicate."""
    pivot = F.max_by("line_id", F.struct("copies", "line_id")).alias("pivot")
    pivots = members.groupBy("bucket").agg(pivot, F.count("*").alias("lines"))
    non_pivots = skew_safe_join(members, pivots, "bucket", spread_by="line_id").filter(
        "line_id != pivot"
    )
    non_pivots = stage(non_pivots.drop("copies"), "pivot-pairs", members.count())
    roots = find_roots(
        _verify_pairs(non_pivots.select("line_id", "pivot"), line_texts, config)
    )

    # Two-line buckets are fully resolved by the pivot comparison.
    non_pivots = non_pivots.filter("lines > 2").drop("lines", "pivot")
    with_roots = replace_with_roots(
        non_pivots.withColumn("root", F.col("line_id")),
        "root",
        roots,
        spread_by="bucket",
    )
    unresolved = stage(
        _filter_multi_cluster_buckets(stage(with_roots, "rooted-buckets")),
        "mixed-buckets",
    )
    a, b = (
        unresolved.filter(F.col("crowd") <= _LARGE_BUCKET_THRESHOLD).alias(side)
        for side in "ab"
    )
    small_bucket_pairs = (
        a.join(b, "bucket").filter("a.root < b.root").select("a.line_id", "b.line_id")
    )
    large_bucket_lines = (
        unresolved.filter(F.col("crowd") > _LARGE_BUCKET_THRESHOLD)
        .select("line_id", "root")
        .distinct()
    )
    edges = _verify_pairs(
        small_bucket_pairs.union(
            _generate_prefix_candidates(
                large_bucket_lines.join(line_texts, "line_id"), config
            )
        ),
        line_texts,
        config,
    )
    merged_roots = find_roots(
        replace_with_roots(
            replace_with_roots(edges, "a", roots, spread_by="b"),
            "b",
            roots,
            spread_by="a",
        )
    )
    return stage(
        replace_with_roots(roots, "root", merged_roots, spread_by="node")
        .union(merged_roots)
        .distinct(),
        "line-roots",
    )


def _verify_pairs(
    pairs: DataFrame, line_texts: DataFrame, config: LineDedupConfig
) -> DataFrame:
    """Return the `(a, b)` line id pairs whose exact Jaccard similarity meets the threshold."""
    pairs = pairs.toDF("a", "b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    pairs = with_texts = stage(pairs.distinct(), "line-pairs")
    for side, other_side, probe in zip(
        "ab", "ba", make_shared_skew_probes(pairs, "a", "b")
    ):
        lines = line_texts.toDF(
            *(
                side if name == "line_id" else f"{name}_{side}"
                for name in line_texts.columns
            )
        )
        with_texts = skew_safe_join(
            with_texts, lines, side, spread_by=other_side, probe=probe
        )
    candidates = with_texts.filter(
        _jaccard_upper_bound() >= config.threshold - _EPSILON
    )
    with_shingles = candidates.select(
        "a",
        "b",
        *(_shingles(f"line_{side}", config).alias(f"of_{side}") for side in "ab"),
    )
    with_shingles = with_shingles.withColumn(
        "shared", F.size(F.array_intersect("of_a", "of_b"))
    )
    # Counting duplicate shingles gives a lower bound on the similarity, which lets most pairs skip the union.
    lower_bound = F.expr("shared / (size(of_a) + size(of_b) - shared)")
    similarity = F.expr("shared / size(array_union(of_a, of_b))")
    is_similar = (lower_bound >= config.threshold) | (similarity >= config.threshold)
    # Filtering before the write would inline the shingling into the predicate and evaluate it twice.
    return (
        stage(
            with_shingles.select("a", "b", is_similar.alias("alike")),
            "line-similarities",
        )
        .filter("alike")
        .select("a", "b")
    )


def _filter_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-cluster buckets, adding the bucket size (`crowd`) and the `largest` cluster's root."""
    bucket_stats = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.count("*").alias("sets"),
            F.sum("count").alias("crowd"),
            F.max_by("root", F.struct("count", "root")).alias("largest"),
        )
    )
    return skew_safe_join(
        members,
        bucket_stats.filter("sets > 1").drop("sets"),
        "bucket",
        spread_by="line_id",
    )


def _generate_prefix_candidates(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Generate cross-cluster candidate pairs with no false negatives (based on PPJoin, Xiao et al., 2008).

    Shingles are ordered by ascending frequency, and those that occur in exactly the same lines form one bucket.
    The overlap of two lines is bounded by either line's `reach`: its shingle count from their first common
    bucket onward.
    """
    min_overlap_ratio = config.threshold / (1 + config.threshold) - _EPSILON
    shingles = lines.select(
        "line_id", "root", F.array_distinct(_shingles("line", config)).alias("shingles")
    )
    lines = stage(shingles.withColumn("size", F.size("shingles")), "line-shingles")
    shingles = lines.select("line_id", F.explode("shingles").alias("shingle"))
    # The top ten bits of a bucket id grow with its line count, so a numeric sort orders buckets from rare to common.
    bucket = F.expr(
        "shiftleft(floor(16 * log2(count(*))), 53) | shiftrightunsigned(bit_xor(line_id), 11)"
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("lines"), bucket.alias("bucket")
    )
    entries = skew_safe_join(
        shingles,
        shingle_stats.filter("lines > 1").drop("lines"),
        "shingle",
        spread_by="line_id",
    )
    sorted_buckets = F.sort_array(F.collect_list("bucket")).alias("shared")
    line_buckets = (
        entries.repartition("line_id")
        .groupBy("line_id")
        .agg(sorted_buckets)
        .join(lines.drop("shingles"), "line_id")
    )
    min_overlap = F.ceil((config.threshold - _EPSILON) * F.col("size")).cast("int")
    prefix = F.slice(
        "shared", 1, F.greatest(F.size("shared") - min_overlap + 1, F.lit(0))
    )
    entries = line_buckets.select("*", F.posexplode(prefix).alias("place", "bucket"))
    entries = entries.groupBy("line_id", "root", "size", "bucket")
    entries = stage(
        entries.agg(F.max(F.size("shared") - F.col("place")).alias("reach")), "prefixes"
    )
    entry = F.struct("line_id", "root", "size", "reach")
    in_largest_cluster = F.col("root") == F.col("largest")
    entries = stage(_filter_multi_cluster_buckets(entries), "mixed-prefixes")

    # The shorter line of a pair needs the larger `reach`. Pairs within a bucket's largest cluster are never generated.
    partner_flags = F.explode(
        F.when(in_largest_cluster, F.lit([False])).otherwise(F.lit([False, True]))
    ).alias("inside")
    shorter = entries.filter(
        F.col("reach") >= 2 * min_overlap_ratio * F.col("size")
    ).select("bucket", partner_flags, entry.alias("a"))
    longer = entries.select(
        "bucket", in_largest_cluster.alias("inside"), entry.alias("b")
    )
    pairs = skew_safe_join(longer, shorter, ["bucket", "inside"], spread_by="b")
    can_meet_threshold = F.least("a.reach", "b.reach") >= min_overlap_ratio * (
        F.col("a.size") + F.col("b.size")
    )
    return pairs.filter(
        F.expr("a.root != b.root AND a.size <= b.size") & can_meet_threshold
    ).select("a.line_id", "b.line_id")
