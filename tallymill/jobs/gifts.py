"""Campaign contribution reports by donor group, candidate and party."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from tallymill.functions.numbers import row_sum
from tallymill.functions.recode import cut, replace_values
from tallymill.operators.binning import build_bin_table
from tallymill.operators.joins import join, lookup_join, reindex
from tallymill.operators.ordering import top_n_by_total
from tallymill.operators.reshape import pivot_table, add_row_shares, stack

AMOUNT_COLUMN = "contb_receipt_amt"

# Deduplication key: filings that match on these columns are the same contribution.
CONTRIBUTION_KEYS = (
    "cand_nm",
    "contbr_nm",
    "contbr_st",
    AMOUNT_COLUMN,
    "contb_receipt_dt",
)

# Bin edges for contribution amounts.
AMOUNT_BIN_EDGES = (0, 1, 10, 100, 1000, 10000, 100000, 1000000, 10000000)

# Map spelling variants of an occupation or employer to its canonical name.
OCCUPATION_ALIASES = {
    "INFORMATION REQUESTED": "NOT PROVIDED",
    "INFORMATION REQUESTED PER BEST EFFORTS": "NOT PROVIDED",
    "INFORMATION REQUESTED (BEST EFFORTS)": "NOT PROVIDED",
    "C.E.O.": "CEO",
}
EMPLOYER_ALIASES = {
    "INFORMATION REQUESTED": "NOT PROVIDED",
    "INFORMATION REQUESTED PER BEST EFFORTS": "NOT PROVIDED",
    "SELF": "SELF-EMPLOYED",
    "SELF EMPLOYED": "SELF-EMPLOYED",
}


def filter_positive_contributions(
    contributions: DataFrame, candidates: Sequence[str] | None = None
) -> DataFrame:
    """Keep positive contributions, excluding refunds, and optionally filter to ``candidates``."""
    donations = contributions.filter(col(AMOUNT_COLUMN) > 0)
    return (
        donations
        if candidates is None
        else donations.filter(col("cand_nm").isin(*candidates))
    )


def compute_party_totals(
    contributions: DataFrame,
    parties: DataFrame,
    labels: Mapping[str, str],
    threshold: int,
) -> DataFrame:
    """Sum positive contributions by occupation, pivoted by party, keeping rows whose total exceeds ``threshold``.

    ``parties`` maps ``cand_nm`` to ``party``.
    """
    donations = (
        filter_positive_contributions(contributions)
        .select(_normalize_occupation(), "cand_nm", AMOUNT_COLUMN)
        .filter(isnotnull("occupation"))
    )
    with_party = lookup_join(donations, parties, "cand_nm", "inner")
    pivoted = pivot_table(
        with_party,
        "occupation",
        "party",
        labels,
        {"total": (F.sum, AMOUNT_COLUMN)},
        names="{label}",
    )
    return pivoted.filter(row_sum(list(labels.values())) > threshold)


def get_top_donor_groups(
    contributions: DataFrame,
    candidates: Sequence[str],
    occupations: int,
    employers: int,
) -> DataFrame:
    """Return each candidate's top occupations and employers by total amount, distinguished by ``kind``."""
    employer = replace_values("contbr_employer", EMPLOYER_ALIASES).alias("employer")
    donations = filter_positive_contributions(contributions, candidates)
    unpivoted = stack(
        donations,
        ["cand_nm", AMOUNT_COLUMN],
        [_normalize_occupation(), employer],
        name="kind",
        value="name",
    )
    ranked = top_n_by_total(
        unpivoted,
        ["cand_nm", "kind"],
        "name",
        AMOUNT_COLUMN,
        max(occupations, employers),
    )
    max_rank = when(col("kind") == "occupation", occupations).otherwise(employers)
    return ranked.filter(col("rank") <= max_rank).select(
        "cand_nm", "kind", "rank", "name", "total"
    )


def compute_shares_by_amount_bin(
    contributions: DataFrame, labels: Mapping[str, str]
) -> DataFrame:
    """Compute the contribution count, total and share per amount bin for each candidate in ``labels``."""
    donations = filter_positive_contributions(contributions, list(labels)).withColumn(
        "bin", cut(AMOUNT_COLUMN, AMOUNT_BIN_EDGES)
    )
    measures = {"count": (count, AMOUNT_COLUMN), "total": (F.sum, AMOUNT_COLUMN)}
    pivoted = pivot_table(
        donations, "bin", "cand_nm", labels, measures, names="{label}_{measure}"
    )
    all_bins = reindex(
        pivoted,
        build_bin_table(contributions.sparkSession, AMOUNT_BIN_EDGES, "bigint"),
        "bin",
    ).drop("bin")
    return add_row_shares(all_bins.fillna(0), _map_share_columns(labels))


def compute_shares_by_state(
    contributions: DataFrame, labels: Mapping[str, str], threshold: int
) -> DataFrame:
    """Compute each labelled candidate's total and share in states where their combined total exceeds ``threshold``."""
    donations = filter_positive_contributions(contributions, list(labels)).filter(
        isnotnull("contbr_st")
    )
    measures = {"total": (F.sum, AMOUNT_COLUMN)}
    pivoted = pivot_table(
        donations,
        "contbr_st",
        "cand_nm",
        labels,
        measures,
        names="{label}_{measure}",
        fill=0,
    )
    return add_row_shares(pivoted, _map_share_columns(labels), threshold)


def join_refunds_to_contributions(contributions: DataFrame) -> DataFrame:
    """Join each refund to every positive contribution from the same donor to the same candidate.

    To handle skew, the pairs for a donor with many filings are distributed across tasks.
    """
    join_keys = ["contbr_nm", "contbr_st", "cand_nm"]
    valid = (
        contributions.select("contribution_id", *join_keys, AMOUNT_COLUMN)
        .dropna()
        .filter(col("contbr_nm") != "")
    )
    pairs = join(
        valid.filter(col(AMOUNT_COLUMN) < 0),
        filter_positive_contributions(valid),
        join_keys,
        suffixes=("_refund", "_gift"),
    )
    refund = col(f"{AMOUNT_COLUMN}_refund")
    donation = col(f"{AMOUNT_COLUMN}_gift")
    id_columns = ["contribution_id_refund", "contribution_id_gift"]
    return pairs.select(
        *id_columns,
        *join_keys,
        refund,
        donation,
        (refund + donation == 0).alias("same_size"),
    )


def _normalize_occupation() -> Column:
    return replace_values("contbr_occupation", OCCUPATION_ALIASES).alias("occupation")


def _map_share_columns(labels: Mapping[str, str]) -> dict[str, str]:
    return {f"{label}_share": f"{label}_total" for label in labels.values()}
