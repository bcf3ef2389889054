"""Tests for benchmark decontamination, checked against a brute-force comparison of all window pairs."""

import random
import re
from itertools import combinations

import pytest

from tallymill.llm import decontamination, reports, reports_sql
from tallymill.llm.decontamination import BenchmarkIndex, SeedFamily
from tallymill.operators.joins import LookupTable
from tests.helpers import (
    assert_matches_sql,
    in_order,
    get_physical_plan,
    rows,
    table,
    write_table,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    numbered,
    prose,
    replace_words,
    with_extra_columns,
)

BENCHMARK_TEXT = " ".join(f"q{i}" for i in range(13))


def build_benchmark_index(spark, texts: list[str | None], **options) -> BenchmarkIndex:
    return BenchmarkIndex(
        table(spark, "item_id long, text string", enumerate(texts)), **options
    )


def brute_force_window_pairs(docs: list[str], items: list[str]) -> list[tuple]:
    matches = []
    for item_id, item in enumerate(
        re.findall(r"[^\W_]+", text.lower()) for text in items
    ):
        length, max_mismatches = (
            (13, 2) if len(item) >= 13 else (len(item), int(len(item) >= 6))
        )
        for doc_id, doc in enumerate(
            re.findall(r"[^\W_]+", text.lower()) for text in docs
        ):
            for start in range(len(doc) - length + 1):
                for item_start in range(len(item) - length + 1):
                    n_mismatches = sum(
                        a != b
                        for a, b in zip(doc[start : start + length], item[item_start:])
                    )
                    if length >= 2 and n_mismatches <= max_mismatches:
                        matches.append(
                            (doc_id, item_id, start, item_start, length, n_mismatches)
                        )
    return sorted(matches)


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize("setting", ["BITMAP_WORDS", "COMMON_SEED_PLACES"])
def test_overlaps_match_brute_force_with_saturated_bitmap_or_only_common_seeds(
    spark, monkeypatch, setting
):
    monkeypatch.setattr(decontamination, setting, 1)
    rng = random.Random(3)
    docs = [
        " ".join(rng.choices(["a", "B,"], k=length))
        for length in (0, 5, 6, 12, 13, 14, 90, 200)
    ]
    items = [
        " ".join(rng.choices(["A", "b"], k=length)) for length in (3, 6, 9, 13, 30)
    ]
    expected = brute_force_window_pairs(docs, items)
    assert len(expected) > 20
    assert (
        rows(build_benchmark_index(spark, items).overlaps(numbered(spark, docs)))
        == expected
    )


def test_flags_any_two_substitutions_but_not_three(spark):
    variants = [
        replace_words(BENCHMARK_TEXT, *positions)
        for count in (2, 3)
        for positions in combinations(range(13), count)
    ]
    flagged_df = build_benchmark_index(spark, [BENCHMARK_TEXT]).flag(
        numbered(spark, variants)
    )
    assert rows(flagged_df.where("contaminated"), "doc_id", "n_items", "n_windows") == [
        (i, 1, 1) for i in range(78)
    ]
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(flagged_df)
    )


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    phrase = "which of the following is the best answer to"
    original_attach = LookupTable.attach
    hit_counts = []
    items = [
        " ".join([phrase, *(f"item{i}x{k}" for k in range(1 + i % 9))])
        for i in range(300)
    ]
    docs = [f"{prose(i, 20)} {phrase} {prose(i + 1, 20)}" for i in range(300)]
    docs += [items[0], replace_words(items[3], 9, 12), replace_words(items[8], 0, 10)]
    # These items are the phrase plus one token, so they match any document with a token after the phrase.
    phrase_item_ids = list(range(0, 300, 9))

    def spy_attach(seeds: LookupTable, *args, **kwargs):
        hits_df = original_attach(seeds, *args, **kwargs)
        hit_counts.append(
            hits_df.where(~hits_df["item_id"].isin(phrase_item_ids)).count()
        )
        return hits_df

    index = build_benchmark_index(spark, items)
    monkeypatch.setattr(LookupTable, "attach", spy_attach)
    phrase_matches = [
        (doc, i, *rest)
        for doc, _, *rest in brute_force_window_pairs(docs[:300], items[:1])
        for i in phrase_item_ids
    ]
    expected = sorted(phrase_matches) + [
        (300 + doc_id, *window)
        for doc_id, *window in brute_force_window_pairs(docs[300:], items)
    ]
    assert rows(index.overlaps(numbered(spark, docs))) == expected
    other_pairs = {
        window[:2] for window in expected if window[1] not in phrase_item_ids
    }
    assert other_pairs == {(301, 3), (302, 8)} and (300, 0, 0, 0, 10, 0) in expected
    assert 0 < sum(hit_counts) < len(docs)


def test_short_items_match_with_one_substitution_at_any_position(spark):
    items = [
        " ".join(f"s{length}x{i}" for i in range(length)) for length in range(2, 13)
    ]
    edits = [(), *combinations(range(12), 1), (0, 1), (0, 5)]
    docs = [
        prefix + replace_words(item, *positions)
        for item in items
        for positions in edits
        for prefix in ("", "so it is ")
    ]
    expected = brute_force_window_pairs(docs, items)
    assert {window[4:] for window in expected} == {(n, 0) for n in range(2, 13)} | {
        (n, 1) for n in range(6, 13)
    }
    assert (
        rows(build_benchmark_index(spark, items).overlaps(numbered(spark, docs)))
        == expected
    )


def test_report_and_sql_handle_unsegmented_scripts_and_short_items(spark, tmp_path):
    # These benchmark questions are synthetic.
    items = [
        "小明每天早上走路去学校需要多少分钟",
        "แมวกินปลากี่ตัว",
        "name three moons",
        "how far can a small frog jump",
    ]
    docs = [
        "请问小明每天晚上走路去学校需要多少分钟呢",
        "วันนี้แมวกินปลากี่ตัวครับ",
        "Now name three moons.",
    ]
    docs += ["How far can a green frog jump?", "小明每天去学校", "name three rivers"]
    write_table(
        tmp_path, "benchmark", "item_id long, text string", list(enumerate(items))
    )
    data_dir = write_table(
        tmp_path, "documents", "doc_id long, text string", list(enumerate(docs))
    )
    flagged_df = reports.benchmark_contamination(spark, data_dir)
    assert rows(flagged_df.where("contaminated"), "doc_id") == [(0,), (1,), (2,), (3,)]
    assert_matches_sql(flagged_df, data_dir, reports_sql.BENCHMARK_CONTAMINATION)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SeedFamily(masks=("111111",))


def test_handles_edge_cases_duplicate_rows_and_column_name_collisions(spark):
    long_contaminated_text = (
        f"{prose(1, 30_000)}\n{BENCHMARK_TEXT.upper().replace(' ', ', ')}"
    )
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "shares an id"),
        (None, "has no id"),
        (None, "has no id"),
    ]
    docs_df = table(
        spark,
        "doc_id long, text string",
        [
            *clean_rows,
            (50, BENCHMARK_TEXT),
            (50, BENCHMARK_TEXT),
            (None, long_contaminated_text),
        ],
    )
    extra_columns = ["_digest", "_found", "seed", "owner", "item_id", "n_items"]
    index = build_benchmark_index(
        spark, [BENCHMARK_TEXT, BENCHMARK_TEXT, None, "", "one"]
    )
    assert rows(
        index.remove_from(with_extra_columns(docs_df, *extra_columns))
    ) == in_order((*row, *extra_columns) for row in clean_rows)
    flagged_df = index.flag(with_extra_columns(docs_df, *extra_columns)).where(
        "contaminated"
    )
    assert rows(flagged_df, "doc_id", "n_items") == [(None, 2), (50, 2), (50, 2)]


def test_empty_tables(spark):
    assert rows(
        build_benchmark_index(spark, []).remove_from(numbered(spark, [BENCHMARK_TEXT]))
    ) == [(0, BENCHMARK_TEXT)]
    assert (
        rows(build_benchmark_index(spark, [BENCHMARK_TEXT]).flag(numbered(spark, [])))
        == []
    )


def test_report_matches_sql(spark, odd_data_dir):
    flagged_df = reports.benchmark_contamination(spark, odd_data_dir)
    assert_matches_sql(flagged_df, odd_data_dir, reports_sql.BENCHMARK_CONTAMINATION)
