"""Tests that samples have the exact requested size, are approximately uniform and do not depend on partitioning."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tallymill.operators import sampling
from tallymill.plans import samples
from tests.helpers import read_records, rows


@pytest.fixture(scope="module")
def gifts(data_dir) -> dict[int, dict]:
    return {
        contribution["contribution_id"]: contribution
        for contribution in read_records(data_dir, "contributions")
    }


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.shuffle_rows(df, "id", seed),
        lambda df, seed: sampling.sample_n(df, "id", 20, seed),
        lambda df, seed: sampling.sample_with_replacement(df, "id", seed, n=700),
    ],
    ids=["shuffle", "without replacement", "with replacement"],
)
def test_sampling_depends_on_seed_but_not_partitioning(spark, draw):
    df = spark.range(300)
    sample = rows(draw(df, 1))
    assert rows(draw(df.repartition(7).sortWithinPartitions(desc("id")), 1)) == sample
    assert rows(draw(df, 2)) != sample
    assert rows(draw(df.limit(0), 1)) == []


def test_shuffle_is_permutation_uncorrelated_with_ids(spark, data_dir, gifts):
    ids, positions = zip(*rows(samples.contribution_shuffle(spark, data_dir)))
    assert (list(ids), sorted(positions)) == (sorted(gifts), list(range(len(gifts))))
    assert abs(np.corrcoef(positions, range(len(gifts)))[0, 1]) < 4 / math.sqrt(
        len(gifts)
    )


def test_fixed_size_sample_returns_distinct_source_rows(spark, data_dir, gifts):
    sample = rows(samples.fixed_size_sample(spark, data_dir))
    ids = [row[1] for row in sample]
    assert sample == [
        (n, i, gifts[i]["cand_nm"], gifts[i]["contb_receipt_amt"])
        for n, i in enumerate(ids)
    ]
    assert len(set(ids)) == 200
    assert abs(sum(np.array(ids) < np.median(list(gifts))) - 100) < 2 * math.sqrt(200)
    assert sampling.sample_n(spark.range(3), "id", 200, seed=1).count() == 3


def test_stratified_sample_returns_up_to_two_rows_per_outlet(spark, data_dir):
    strata: dict[int, list[int]] = {}
    for report in read_records(data_dir, "outlet_days"):
        strata.setdefault(report["outlet_id"], []).append(report["report_id"])
    sample = rows(samples.stratified_sample(spark, data_dir))
    expected = [
        (outlet, draw, len(ids))
        for outlet, ids in strata.items()
        for draw in range(min(2, len(ids)))
    ]
    assert [row[:3] for row in sample] == sorted(expected)
    assert len({row[3] for row in sample}) == len(sample)
    relative_ranks = [
        (sorted(strata[outlet]).index(report) + 0.5) / size
        for outlet, _, size, report, _ in sample
    ]
    assert abs(np.mean(relative_ranks) - 0.5) < 1.2 / math.sqrt(len(sample))


def test_bootstrap_sample_has_expected_duplicate_rate(spark, data_dir, gifts):
    sample = rows(samples.bootstrap_sample(spark, data_dir))
    n = len(gifts)
    assert [row[0] for row in sample] == list(range(n))
    assert all(amount == gifts[i]["contb_receipt_amt"] for _, i, amount in sample)
    assert abs(
        len({row[1] for row in sample}) - n * (1 - 1 / math.e)
    ) < 1.5 * math.sqrt(n)


def test_random_columns_follow_expected_distributions(spark, data_dir):
    _, normal, uniform, integer = np.array(
        rows(samples.random_columns(spark, data_dir))
    ).T
    tolerance = 4 / math.sqrt(len(normal))
    assert abs(normal.mean()) < tolerance and abs(normal.std() - 1) < tolerance
    assert (
        0 <= uniform.min()
        and uniform.max() < 1
        and abs(uniform.mean() - 0.5) < 0.3 * tolerance
    )
    assert np.bincount(integer.astype(int)) / len(integer) == pytest.approx(
        [0.2] * 5, abs=0.4 * tolerance
    )
    assert np.abs(np.corrcoef([normal, uniform, integer]) - np.eye(3)).max() < tolerance


def test_holdout_split_flags_first_eligible_rows(spark):
    df = spark.range(20).repartition(4)
    flagged_df = sampling.holdout_split(df, "id", 3, among=col("id") > 9)
    assert rows(flagged_df) == [(i, i in (10, 11, 12)) for i in range(20)]
    assert rows(sampling.holdout_split(df, "id", 0)) == [(i, False) for i in range(20)]
