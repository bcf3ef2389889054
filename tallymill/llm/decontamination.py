"""Find benchmark passages in training text, also where a few words were replaced.

A *spaced seed* hashes the tokens under the ones of a mask and ignores those under its zeros (Ma, Tromp and Li,
"PatternHunter", 2002). Seeds of both sides are joined, and the tokens around each hit are compared one by one.
Everything here is a built-in expression.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_remove,
    array_repeat,
    array_size,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    forall,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tallymill.columns import quoted, with_column_evaluated_once
from tallymill.llm.frames import text_digest, unique_column_name
from tallymill.operators.joins import LookupTable, attach_group_stats, lookup_join
from tallymill.scratch import materialize

# Tokens are runs of letters, marks and digits in lower case, so punctuation and layout cannot hide a passage.
TOKEN_BREAK = r"[^\p{L}\p{M}\p{N}]+"

# Thai, Lao, Burmese, Khmer, Japanese and Chinese have no spaces, so each character with its marks is a token.
UNSPACED_CHARACTER = (
    r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{312F}\x{31F0}-\x{9FFF}\x{F900}-\x{FAFF}"
    r"\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}]\p{M}*"
)

# From this many tokens on, an item that is shorter than the window is still known with one of them replaced.
MIN_TOLERANT_TOKENS = 6

# The 64-bit words in the bitmap of benchmark seeds. This bounds its broadcast, however large the benchmark is.
BITMAP_WORDS = 2**21
BITS_PER_SEED = 3

# A seed at this many places of the benchmark is a stock phrase, and is joined together with one further token.
# That keeps its documents from meeting all of its items. Results do not depend on the number.
COMMON_SEED_PLACES = 16


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, mark in enumerate(mask) if mark == "1"]


@dataclass(frozen=True)
class SeedFamily:
    """An overlap is ``window`` aligned tokens of which at most ``substitutions`` differ.

    The masks must be lossless: wherever the substitutions fall, some mask fits in the window without reading one.
    """

    masks: tuple[str, ...] = ("111111", "11001010011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(read.isdisjoint(replaced) for read in placements):
                raise ValueError(
                    f"the masks miss a window whose tokens {replaced} are replaced"
                )

    @property
    def shortest(self) -> int:
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """How many tokens before a seed a window that holds it can begin. A short item has a seed halfway."""
        return max(self.window - self.shortest, (self.window - 1) // 2)


class BenchmarkIndex:
    """The seeds of all benchmark items, to be searched for in any number of corpora.

    An item shorter than the window must occur whole, with at most one token replaced, or unchanged if it has fewer
    than ``MIN_TOLERANT_TOKENS``. A lone token is no passage and matches nothing, like a null or empty text on either
    side. A repeated item counts once.
    """

    def __init__(
        self,
        items: DataFrame,
        id_column: str = "item_id",
        text: str = "text",
        family: SeedFamily = SeedFamily(),
    ):
        self.family = family
        tokens = _with_token_hashes(
            items.select(quoted(id_column), quoted(text)).toDF("item_id", "text"),
            family,
        )
        tokens = tokens.withColumn("length", least("n_tokens", lit(family.window)))
        short = _build_short_item_seeds(
            tokens.filter(col("length").between(2, family.window - 1)), family
        )
        seeds = _seeds(
            tokens.filter(col("length") == family.window), family, family.masks
        ).unionByName(short)
        described = seeds.select(
            "seed",
            "item_id",
            col("position").alias("item_position"),
            "length",
            _context_hashes(family).alias("item_context"),
        )
        places = materialize(described.distinct())
        runs = (
            places.filter(col("length") < family.window)
            .select(_run_length(family))
            .distinct()
            .collect()
        )
        self._masks = tuple(sorted({*family.masks, *("1" * run for (run,) in runs)}))
        common = materialize(
            places.groupBy("seed").count().filter(col("count") >= COMMON_SEED_PLACES)
        )
        self._has_common_seeds = not common.isEmpty()
        if self._has_common_seeds:
            counted = lookup_join(places, common, "seed")
            rare, stock = (
                counted.filter(isnull("count") == is_rare).drop("count")
                for is_rare in (True, False)
            )
            places = rare.unionByName(_with_rarest_tokens(stock, family))
        self._seeds = LookupTable(places, "seed")
        entries = self._seeds.rows.select("seed").unionByName(
            common, allowMissingColumns=True
        )
        common_bits = bit_or(when(isnotnull("count"), _seed_bitmask())).alias(
            "common_bits"
        )
        self._bitmap = entries.groupBy(_bitmap_word_index().alias("word")).agg(
            bit_or(_seed_bitmask()).alias("bits"), common_bits
        )

    def overlaps(
        self, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Every verified window once: the document's id, ``item_id``, the token positions ``start`` and
        ``item_start`` (from 0), its ``length`` in tokens and its number of ``substitutions``.
        """
        texts = docs.select(quoted(id_column), quoted(text)).toDF("owner", "text")
        return self._windows(texts).withColumnRenamed("owner", id_column)

    def flag(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with ``contaminated``, ``n_items`` and ``n_windows``, which replace columns of those names.

        A verdict depends on the text alone, so null and repeated ids make no difference.
        """
        marked, found = self._marked(docs, text)
        counts = {
            name: zeroifnull(col(found)[name]) for name in ("n_items", "n_windows")
        }
        return marked.withColumns({"contaminated": isnotnull(found)} | counts).drop(
            found
        )

    def remove_from(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """The rows of ``docs`` that overlap no item, unchanged."""
        marked, found = self._marked(docs, text)
        return marked.filter(isnull(found)).drop(found)

    def _marked(self, docs: DataFrame, text: str) -> tuple[DataFrame, str]:
        """``docs`` with a struct of counts that is null for clean texts, and that column's name."""
        digest = unique_column_name(docs, "_digest")
        found = unique_column_name(docs, "_found")
        keyed = docs.withColumn(digest, text_digest(quoted(text)))
        windows = self._windows(
            keyed.select(digest, quoted(text)).toDF("owner", "text")
        )
        counts = struct(
            F.count("*").alias("n_items"), F.sum("count").alias("n_windows")
        ).alias(found)
        per_text = (
            windows.groupBy("owner", "item_id")
            .count()
            .groupBy(col("owner").alias(digest))
            .agg(counts)
        )
        return lookup_join(keyed, per_text, digest, one_pass=True).drop(digest), found

    def _screened(self, seeds: DataFrame) -> DataFrame:
        """The bitmap turns away nearly all seeds of the corpus during the scan, before anything is shuffled."""
        return (
            seeds.withColumn("word", _bitmap_word_index())
            .join(broadcast(self._bitmap), "word")
            .filter(_has_seed_bits("bits"))
        )

    def _windows(self, texts: DataFrame) -> DataFrame:
        family = self.family
        columns = ["owner", "seed", "position", "context"]
        seeds = _seeds(_with_token_hashes(texts, family), family, self._masks)
        possible = self._screened(seeds).withColumn("context", _context_hashes(family))
        if self._has_common_seeds:
            further = when(
                _has_seed_bits("common_bits"), _extended_seeds("context")
            ).otherwise(array())
            extended = possible.withColumn(
                "seed", explode(array_append(further, col("seed")))
            )
            possible = self._screened(extended.select(columns))
        possible = possible.select(columns)
        differs = zip_with(
            "context", "item_context", lambda ours, theirs: (ours != theirs).cast("int")
        )
        hits = with_column_evaluated_once(
            self._seeds.attach(possible, "inner", one_pass=True), "differs", differs
        )

        def n_differing(shift: Column) -> Column:
            """Null for a window that reaches past an end of either text."""
            return aggregate(
                F.slice("differs", shift + 1, "length"),
                lit(0),
                lambda total, one: total + one,
            )

        per_shift = transform(sequence(lit(0), lit(family.lead)), n_differing)
        offset = col("shift") - family.lead
        starts = (col("position") + offset).alias("start"), (
            col("item_position") + offset
        ).alias("item_start")
        return (
            hits.select("*", posexplode(per_shift).alias("shift", "substitutions"))
            .filter(col("substitutions") <= _allowed_substitutions(family))
            .select("owner", "item_id", *starts, "length", "substitutions")
            .distinct()
        )


def _with_token_hashes(texts: DataFrame, family: SeedFamily) -> DataFrame:
    """``texts`` with ``n_tokens``, and the hashes of the tokens ``padded`` with nulls at both ends."""

    def nulls(count: int) -> Column:
        return array_repeat(lit(None).cast("long"), count)

    spaced = regexp_replace(lower("text"), UNSPACED_CHARACTER, " $0 ")
    tokens = transform(
        array_remove(split(spaced, TOKEN_BREAK), ""), lambda token: xxhash64(token)
    )
    padded = with_column_evaluated_once(
        texts, "padded", concat(nulls(family.lead), tokens, nulls(family.window))
    )
    return padded.withColumn(
        "n_tokens", array_size("padded") - (family.lead + family.window)
    )


def _token_hash_at(family: SeedFamily, offset: int) -> Column:
    return get("padded", col("position") + (family.lead + offset))


def _seeds(tokens: DataFrame, family: SeedFamily, masks: tuple[str, ...]) -> DataFrame:
    """A row for each mask at each token ``position``, with its ``seed``."""
    seeds = [
        xxhash64(*[_token_hash_at(family, at) for at in _mask_offsets(mask)])
        for mask in masks
    ]
    last = col("n_tokens") - min(map(len, masks))
    placed = tokens.withColumn(
        "position", explode(when(last >= 0, sequence(lit(0), last)))
    )
    return placed.withColumn("seed", explode(array(*seeds)))


def _build_short_item_seeds(items: DataFrame, family: SeedFamily) -> DataFrame:
    """The seeds of items shorter than the window: one run of tokens more than substitutions can spoil.

    The hash skips nulls, so a run has the same seed as a mask of as many ones.
    """
    run = _run_length(family)
    starts = sequence(lit(0), run * _allowed_substitutions(family), run)
    seed = xxhash64(
        *[when(run > at, _token_hash_at(family, at)) for at in range(family.window)]
    )
    return items.withColumn("position", explode(starts)).withColumn("seed", seed)


def _run_length(family: SeedFamily) -> Column:
    return floor(col("length") / (_allowed_substitutions(family) + 1)).cast("int")


def _context_hashes(family: SeedFamily) -> Column:
    """The token hashes of all windows that can hold a seed; null beyond the ends of the text."""
    return F.slice("padded", col("position") + 1, family.lead + family.window)


def _allowed_substitutions(family: SeedFamily) -> Column:
    if_short = when(
        col("length") >= MIN_TOLERANT_TOKENS, min(family.substitutions, 1)
    ).otherwise(0)
    return when(col("length") == family.window, family.substitutions).otherwise(
        if_short
    )


def _extended_seeds(context: str) -> Column:
    """The seed hashed together with each token of its context in turn."""
    return transform(context, lambda token, offset: xxhash64("seed", offset, token))


def _with_rarest_tokens(places: DataFrame, family: SeedFamily) -> DataFrame:
    """Benchmark ``places``, each under its seed extended by the rarest tokens of every window around it.

    A window gives one token more than may be replaced, so every overlap agrees in at least one of them.
    """

    def rarest(shift: Column) -> Column:
        inside = F.filter(
            "ranked",
            lambda token: token["offset"].between(shift, shift + col("length") - 1),
        )
        is_whole = forall(F.slice("item_context", shift + 1, "length"), isnotnull)
        return F.slice(
            inside["extended"],
            1,
            when(is_whole, _allowed_substitutions(family) + 1).otherwise(0),
        )

    tokens = places.select(
        "*", posexplode(_extended_seeds("item_context")).alias("offset", "extended")
    )
    counted = attach_group_stats(tokens, "extended", {"frequency": F.count("*")})
    ranked = sort_array(collect_list(struct("frequency", "offset", "extended"))).alias(
        "ranked"
    )
    chosen = array_distinct(
        flatten(transform(sequence(lit(0), lit(family.lead)), rarest))
    )
    return (
        counted.groupBy(places.columns)
        .agg(ranked)
        .withColumn("seed", explode(chosen))
        .drop("ranked")
    )


def _bitmap_word_index() -> Column:
    """The word of the bitmap in which a ``seed`` sets its :func:`_bits`."""
    return pmod(shiftright("seed", 6 * BITS_PER_SEED), lit(BITMAP_WORDS))


def _seed_bitmask() -> Column:
    places = (
        shiftright("seed", 6 * index).bitwiseAND(63).cast("int")
        for index in range(BITS_PER_SEED)
    )
    bits = (call_function("shiftleft", lit(1).cast("long"), place) for place in places)
    return reduce(lambda first, second: first.bitwiseOR(second), bits)


def _has_seed_bits(word: str) -> Column:
    return bitwise_not(word).bitwiseAND(_seed_bitmask()) == 0
