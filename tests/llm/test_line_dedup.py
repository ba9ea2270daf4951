from functools import cache
from random import Random

import pytest

from tallyworks.llm import line_dedup
from tallyworks.llm.line_dedup import (
    LineDedupConfig,
    deduplicate_lines,
    remove_repeated_lines,
)
from tests.llm.corpus import (
    make_documents_df,
    brute_force_components,
    sort_rows,
    jaccard,
    make_edge_case_documents,
    make_random_text,
)


@cache
def shingles(line):
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def brute_force_line_dedup(rows):
    """Deduplicate lines by comparing all distinct pairs. Assumes rows with the same ID share no lines."""
    distinct_rows = sorted(
        {row for row in rows if row[1]}, key=lambda row: (row[0] is not None, row[0])
    )
    occurrences = [
        (row, line_no, line.strip(" \t\r"))
        for row in distinct_rows
        for line_no, line in enumerate(row[1].split("\n"))
    ]
    clusters = brute_force_components(
        {line for *_, line in occurrences if line},
        lambda a, b: jaccard(shingles(a), shingles(b)) >= 0.8,
    )
    seen, removed = set(), {row: [] for row in rows}
    for row, line_no, line in occurrences:
        if line and clusters[line] in seen:
            removed[row].append(line_no)
        seen.add(clusters.get(line))

    def get_remaining_text(row):
        return row[1] and "\n".join(
            line for i, line in enumerate(row[1].split("\n")) if i not in removed[row]
        )

    return sort_rows((row[0], get_remaining_text(row), removed[row]) for row in rows)


def add_typos(line, num_typos, rng):
    chars = list(line)
    for position in rng.sample(range(1, len(line) - 1), num_typos):
        chars[position] = rng.choice("XYZ")
    return "".join(chars)


def test_line_dedup_matches_brute_force(spark):
    rng = Random(0)
    base = make_random_text(1, 45)
    template = make_random_text(2, 40)
    # Cover many near-duplicates (some below the threshold), a transitive chain, and templated lines (some similar).
    lines = [add_typos(base, rng.randrange(8), rng) for _ in range(150)]
    chain_words = make_random_text(3, 70).split()
    lines += [" ".join(chain_words[start : start + 40]) for start in range(0, 30, 2)]
    lines += [
        f"{template} {make_random_text(100 + i % 50, 9)}{'!' * (i // 50)}"
        for i in range(60)
    ]
    lines += [make_random_text(200 + i, 12) for i in range(50)] + [
        "Menu",
        " Menu\r",
        "menu",
        "",
        " ",
        "",
    ] * 5
    rng.shuffle(lines)
    rows = (
        [(doc_id, "\n".join(lines[doc_id::70])) for doc_id in range(70)]
        + make_edge_case_documents()
        + [(99, "Menu")]
    )
    assert sort_rows(
        deduplicate_lines(make_documents_df(spark, rows)).collect()
    ) == brute_force_line_dedup(rows)


def test_keeps_one_copy_of_frequent_line_and_preserves_other_columns(strict_spark):
    footer = make_random_text(1, 30)
    rows = [
        (i, f"{make_random_text(10 + i, 8)}\n{footer}{i % 3 * '.'}\n{footer}")
        for i in range(300)
    ]
    expected = [
        (i, make_random_text(10 + i, 8) + (f"\n{footer}" if i == 0 else ""))
        for i in range(300)
    ]
    result_df = remove_repeated_lines(make_documents_df(strict_spark, rows))
    assert sort_rows(result_df.collect()) == sort_rows(
        make_documents_df(strict_spark, expected).collect()
    )


def test_lsh_recall_is_high_just_above_threshold(spark):
    pairs = [
        (make_random_text(seed, 10 + seed % 60), f" {make_random_text(-seed, 30)}")
        for seed in range(1, 1000)
    ]
    pairs = [
        (line, line + suffix[: len(shingles(line)) // 4]) for line, suffix in pairs
    ]
    assert all(0.8 <= jaccard(*map(shingles, pair)) < 0.82 for pair in pairs)
    lines = [
        (2 * i + side, pair[side], 1) for i, pair in enumerate(pairs) for side in (0, 1)
    ]
    lines_df = spark.createDataFrame(
        lines, "line_id bigint, line string, copies bigint"
    )
    buckets_df = line_dedup._compute_lsh_buckets(lines_df, LineDedupConfig())
    buckets = {row.line_id: set(row.buckets) for row in buckets_df.collect()}
    candidates = [i for i in range(len(pairs)) if buckets[2 * i] & buckets[2 * i + 1]]
    assert len(candidates) >= 0.985 * len(pairs)


@pytest.mark.parametrize(
    "length, added", [(12, 1), (17, 2), (17, 1), (22, 3), (27, 4), (37, 6), (40, 6)]
)
def test_lsh_recall_is_high_for_short_lines(spark, length, added):
    pairs = [
        (line[: length - added], line[:length])
        for line in (make_random_text(seed, 12) for seed in range(2000))
    ]
    pairs = [pair for pair in pairs if jaccard(*map(shingles, pair)) >= 0.8]
    lines = [
        (2 * i + side, pair[side], 1) for i, pair in enumerate(pairs) for side in (0, 1)
    ]
    lines_df = spark.createDataFrame(
        lines, "line_id bigint, line string, copies bigint"
    )
    buckets = {
        row.line_id: set(row.buckets)
        for row in line_dedup._compute_lsh_buckets(
            lines_df, LineDedupConfig()
        ).collect()
    }
    num_candidates = sum(
        bool(buckets[2 * i] & buckets[2 * i + 1]) for i in range(len(pairs))
    )
    assert num_candidates >= 0.99 * len(pairs) > 1900


def test_signature_plan_does_not_grow_with_band_count(spark, capsys):
    lines_df = spark.createDataFrame(
        [(1, make_random_text(1, 20), 1)], "line_id bigint, line string, copies bigint"
    )
    shift_counts = []
    for bands in (1, 10):
        line_dedup._compute_lsh_buckets(lines_df, LineDedupConfig(bands=bands)).explain(
            "formatted"
        )
        shift_counts.append(capsys.readouterr().out.count("shiftleft"))
    assert shift_counts[0] == shift_counts[1] > 0


def test_shingle_is_ranked_once_regardless_of_minhash_count(spark, capsys):
    lines_df = spark.createDataFrame(
        [(1, make_random_text(1, 20), 1)], "line_id bigint, line string, copies bigint"
    )
    line_dedup._compute_lsh_buckets(lines_df, LineDedupConfig()).explain("formatted")
    assert capsys.readouterr().out.count("shiftleft") == 1


def test_bands_map_to_distinct_buckets_for_lines_with_few_shingles(spark):
    lines = [(1, "a", 1), (2, "ab" * 9, 1), (3, "ab" * 900, 1)]
    lines_df = spark.createDataFrame(
        lines, "line_id bigint, line string, copies bigint"
    )
    single_char_buckets, short_buckets, long_buckets = (
        set(row.buckets)
        for row in sorted(
            line_dedup._compute_lsh_buckets(lines_df, LineDedupConfig()).collect()
        )
    )
    assert (
        short_buckets == long_buckets
        and len(single_char_buckets | short_buckets) == 2 * LineDedupConfig().bands
    )


def test_verification_counts_repeated_shingle_once(spark):
    lines = [
        "ab" * 9,
        "ab" * 900,
        "ab" * 900 + "c",
        make_random_text(1, 200),
        make_random_text(1, 200) + "!",
    ]
    lines_df = spark.createDataFrame(enumerate(lines), "line_id bigint, line string")
    lines_df = lines_df.join(
        line_dedup._build_bitmaps(lines_df, LineDedupConfig()), "line_id"
    )
    pairs_df = spark.createDataFrame([(0, 1), (1, 2), (3, 4)], "a bigint, b bigint")
    assert sorted(
        line_dedup._verify_pairs(pairs_df, lines_df, LineDedupConfig()).collect()
    ) == [(0, 1), (3, 4)]


def test_bitmap_plan_is_small(spark, capsys):
    lines_df = spark.createDataFrame(
        [(1, make_random_text(1, 20))], "line_id bigint, line string"
    )
    line_dedup._build_bitmaps(lines_df, LineDedupConfig()).explain("formatted")
    assert len(capsys.readouterr().out) < 20_000


def test_bitmaps_give_jaccard_upper_bound_and_prune_most_dissimilar_pairs(spark):
    rng = Random(1)
    lines = [make_random_text(seed, 10 + seed) for seed in range(60)]
    pairs = [
        (line, add_typos(line, rng.randrange(len(line) // 20), rng)) for line in lines
    ]
    pairs += [
        ("a", "a"),
        ("a", "b"),
        ("ab" * 9, "ab" * 900),
        ("é" * 30, "é" * 31 + "!"),
        (make_random_text(1, 5000),) * 2,
    ]
    lines_df = spark.createDataFrame(
        enumerate(line for pair in pairs for line in pair),
        "line_id bigint, line string",
    )
    bitmaps = sorted(line_dedup._build_bitmaps(lines_df, LineDedupConfig()).collect())
    schema = "length_a bigint, bitmap_a array<bigint>, length_b bigint, bitmap_b array<bigint>"
    pairs_df = spark.createDataFrame(
        [a[1:] + b[1:] for a, b in zip(bitmaps[::2], bitmaps[1::2])], schema
    )
    bounds = [
        bound
        for (bound,) in pairs_df.select(line_dedup._jaccard_upper_bound()).collect()
    ]
    similarities = [jaccard(*map(shingles, pair)) for pair in pairs]
    assert all(
        bound >= similarity - 1e-9
        for bound, similarity in zip(bounds, similarities, strict=True)
    )
    dissimilar_bounds = [
        bound for bound, similarity in zip(bounds, similarities) if similarity < 0.7
    ]
    assert (
        sum(bound < 0.8 for bound in dissimilar_bounds)
        >= 0.9 * len(dissimilar_bounds)
        > 0
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_documents_df(spark, [])).count() == 0
