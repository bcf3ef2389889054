"""Tests for the Jaccard similarity join and its stages, checked against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallymill.llm import components, jaccard, reports, reports_sql
from tallymill.llm.jaccard import JaccardJoin
from tallymill.llm.prefixes import PrefixScheme
from tallymill.operators import joins
from tallymill.session import session_setting
from tests.helpers import assert_matches_sql, in_order, rows, table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    numbered,
    prose,
    replace_words,
    with_extra_columns,
)


def make_shingle_set(text: str | None, n: int = 5) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    )


def brute_force_similar_pairs(
    sets: list[frozenset], percent: int = 80
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def label_connected_components(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    labels = list(range(n_nodes))
    while pending := [(i, j) for i, j in edges if labels[i] != labels[j]]:
        for i, j in pending:
            labels[i] = labels[j] = min(labels[i], labels[j])
    return labels


@pytest.fixture
def n_paired(monkeypatch) -> list[int]:
    """Record the output row count of each postings join."""
    counts = []

    def spy_join(*args, **kwargs):
        joined_df = joins.join(*args, **kwargs)
        counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(jaccard, "join", spy_join)
    return counts


@pytest.mark.parametrize("limits", [(), (0,), (3, 20), (0, 0), (2, 8, 30)])
@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similar_sets_share_signature_with_valid_overlap_upper_bound(percent, limits):
    rng = random.Random(percent)
    scheme = PrefixScheme(percent, limits)
    tokens = [rng.getrandbits(64) - 2**63 for _ in range(90)]
    sets = [
        frozenset(
            token
            for token in tokens[: rng.choice((2, 5, 9, 18, 36, 72, 90))]
            if rng.random() < density
        )
        for density in (1, 0.97, 0.9, 0.8) * 40
    ]
    frequency = Counter(token for tokens in sets for token in tokens)

    def compute_signatures(tokens: frozenset) -> dict[int, int]:
        shared = [token for token in tokens if frequency[token] > 1]
        entries = scheme.signatures(
            len(tokens),
            np.array(shared, np.int64),
            np.array([frequency[t] for t in shared]),
        )
        return dict(sorted(entries))

    signatures = [compute_signatures(tokens) if tokens else {} for tokens in sets]
    similar_pairs = brute_force_similar_pairs(sets, percent)
    assert similar_pairs
    for i, j in similar_pairs:
        upper_bound = max(
            min(signatures[i][key], signatures[j][key])
            for key in signatures[i].keys() & signatures[j].keys()
        )
        assert upper_bound >= len(sets[i] & sets[j])


def test_signature_count_is_linear_for_large_set_of_frequent_tokens():
    tokens = np.random.default_rng(0).integers(-(2**62), 2**62, 20_000)
    signatures = [
        signature
        for signature, _ in PrefixScheme().signatures(
            20_000, tokens, np.full(20_000, 10**6)
        )
    ]
    assert len(signatures) < 2 * len(tokens) and not set(signatures) & set(
        tokens.tolist()
    )


def test_connected_components_on_shuffled_chain_and_star_graph(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_CONTRACTION", 1)
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(40, 300)),
        (301, 301),
        (302, 303),
        (303, 302),
    ]
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "20"):
        roots_df = components.connected_components(
            table(spark, "a long, b long", edges)
        )
    assert rows(roots_df) == [
        (node, root)
        for node, root in enumerate(label_connected_components(304, edges))
        if node != root
    ]


def test_dense_overlaps_match_brute_force(spark):
    rng = random.Random(5)
    texts = [
        " ".join(f"w{word}" for word in rng.sample(range(16), rng.randint(7, 11)))
        for _ in range(150)
    ]
    sets = [make_shingle_set(text, 1) for text in texts]
    join = JaccardJoin(
        numbered(spark, texts), shingle_words=1, scheme=PrefixScheme(80, (75, 88))
    )
    labels = label_connected_components(len(texts), brute_force_similar_pairs(sets))
    assert 5 < len(set(labels)) < 140
    assert rows(join.components()) == [
        (i, len(sets[i]), label) for i, label in enumerate(labels)
    ]
    assert rows(join.pairs()) == [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in brute_force_similar_pairs(sets)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_edge_cases_threshold_ties_and_skewed_clusters_match_brute_force(spark):
    base_text = prose(1, 120)
    long_text = prose(2, 20_000)
    words = [f"w{i}" for i in range(104)]
    boundary_texts = [" ".join(words[:count]) for count in (104, 84)] + [
        " ".join(words[21:])
    ]
    short_texts = ["One", "ONE ", "É", "é", "a b c d", "a  b\nc d", "a b c d e"]
    near_duplicates = [
        replace_words(base_text, pos, (7 * pos) % 120) for pos in range(60)
    ] + [base_text] * 30
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *short_texts,
        *near_duplicates,
    ]
    texts += [
        long_text,
        replace_words(long_text, 19_000),
        f"{base_text} {long_text[:900]}",
    ]
    sets = [make_shingle_set(text) for text in texts]
    labels = label_connected_components(len(texts), brute_force_similar_pairs(sets))
    assert labels[18:21] == [18, 18, 20]
    components_df = JaccardJoin(numbered(spark, texts)).components()
    assert rows(components_df) == [
        (i, len(sets[i]), label) for i, label in enumerate(labels)
    ]


def test_deduplicates_with_null_ids_duplicate_ids_and_column_name_collisions(spark):
    first = prose(1, 150)
    second = prose(2, 150)
    third = prose(3, 150)
    expected_rows = [
        (3, first),
        (3, second),
        (None, third),
        (8, None),
        (8, None),
        (9, ""),
    ]
    duplicate_rows = [
        (3, first),
        (None, first),
        (5, replace_words(first, 70)),
        (None, third),
    ]
    extra_columns = ["_digest", "_group", "id", "node", "size", "component_id", "leads"]
    join = JaccardJoin(
        with_extra_columns(
            table(spark, "doc_id long, text string", duplicate_rows + expected_rows),
            *extra_columns,
        )
    )
    assert rows(join.deduplicated()) == in_order(
        (*row, *extra_columns) for row in expected_rows
    )
    assert rows(join.representatives().filter("doc_id IS NULL")) == [
        (None, None),
        (None, None),
        (None, 3),
    ]


def test_near_duplicates_and_templated_texts_do_not_cause_join_explosion(
    spark, n_paired
):
    base_text, template = prose(1, 150), prose(2, 128)
    near_duplicates = [
        f"{replace_words(base_text, i % 150)} copy{i}" for i in range(300)
    ]
    templated_texts = [
        " ".join([template, *(f"own{i}x{k}" for k in range(22))]) for i in range(300)
    ]
    components_df = JaccardJoin(
        numbered(
            spark,
            [*near_duplicates, *templated_texts, " ".join(template.split()[:100])],
        )
    ).components()
    assert rows(components_df, "doc_id", "component_id") == [
        (i, 0 if i < 300 else i) for i in range(601)
    ]
    assert sum(n_paired) < 30 * 601


def test_large_clusters_overlapping_below_threshold_do_not_cause_join_explosion(
    spark, n_paired
):
    base_texts = [
        " ".join(parts)
        for parts in combinations([prose(seed, 100) for seed in range(4)], 3)
    ]
    texts = [f"{base_text} copy{i}" for base_text in base_texts for i in range(200)]
    components_df = JaccardJoin(numbered(spark, texts)).components()
    assert rows(components_df, "doc_id", "component_id") == [
        (i, i - i % 200) for i in range(800)
    ]
    assert sum(n_paired) < 30 * len(texts)


@pytest.mark.usefixtures("as_if_large")
def test_preserves_edges_into_large_clusters(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "CROWD_SIZE", 2)
    rng = random.Random(8)
    texts = [
        " ".join(f"w{word}" for word in rng.sample(range(16), rng.randint(8, 12)))
        for _ in range(220)
    ]
    labels = label_connected_components(
        len(texts),
        brute_force_similar_pairs([make_shingle_set(text, 1) for text in texts]),
    )
    assert 5 < len(set(labels)) < 200
    components_df = JaccardJoin(
        numbered(spark, texts), shingle_words=1, scheme=PrefixScheme(80, (1_000,))
    ).components()
    assert rows(components_df, "doc_id", "component_id") == list(enumerate(labels))


def test_empty_table(spark):
    assert rows(JaccardJoin(numbered(spark, [])).components()) == []


def test_report_matches_sql(spark, odd_data_dir):
    assert_matches_sql(
        reports.jaccard_components(spark, odd_data_dir),
        odd_data_dir,
        reports_sql.JACCARD_COMPONENTS,
    )
