"""Exact Jaccard similarity joins over sets of domain tokens.

Catalyst cannot turn a Jaccard predicate into an equi-join, so this module
supplies the one rewrite the library needs, written as ordinary DataFrame
operations (prefix filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006;
Vernica, Carey and Li, SIGMOD 2010):

1. Identical sets collapse to one set with a short key and its number of rows,
   so a family of records sharing a domain set is scored once, however large.
2. Tokens are ordered by ``(frequency, token)``, one order for both sides, so
   the rare tokens come first and the frequent ones rarely enter a prefix.
3. A set of size ``n`` keeps its first ``n - max(ceil(t * n), min_overlap) + 1``
   tokens: two sets reaching the threshold must share one of them.
4. Prefix rows equi-join on the token.  A token in many prefixes is cut into
   blocks and its rows meet block by block, so no task compares more than a
   bounded number of sets with each other.
5. The positions of the first shared token bound the overlap of two sets, which
   drops most candidates before their tokens are compared.
6. Candidates are verified on their full sets.

Thresholds, prefix lengths and bounds are computed in exact decimal
arithmetic; the weight is one double division of two integers.

The result is a :class:`SetLinks`: linked pairs of set keys with the rows that
hold each set.  Counts, degrees and components follow from it directly
(:mod:`simgraph.operators.set_graph`).  Where only edges are wanted,
:func:`similar_rows` gives the pairs of records as they are found; repeated
records repeat edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from simgraph.functions import decimal_literal, h32
from simgraph.session import checkpointed, stored

SET = "set"


def jaccard_columns(a: Column, b: Column) -> list[Column]:
    """``intersection_size``, ``union_size`` and ``jaccard`` of two distinct token arrays.

    Two empty sets score 0.
    """
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    score = F.when(union == 0, F.lit(0.0)).otherwise(inter / union)
    return [inter.alias("intersection_size"), union.alias("union_size"), score.alias("jaccard")]


def jaccard_scores(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Add intersection size, union size and Jaccard score of two set columns to each pair."""
    return pairs.select("*", *jaccard_columns(F.col(left), F.col(right)))


def _least_overlap(sizes: Column, threshold: float, inclusive: bool, min_overlap: int) -> Column:
    """Shared tokens that two sets need at least, given the sum of their sizes, in whole numbers.

    With the threshold as the fraction ``p / q``, a score of at least ``p / q``
    means ``(p + q) * shared >= p * sizes``.
    """
    p, q = Decimal(str(threshold)).as_integer_ratio()
    round_up = p + q - 1 if inclusive else p + q
    needed = F.call_function("div", sizes.cast("bigint") * p + round_up, F.lit(p + q).cast("bigint"))
    return F.greatest(needed, F.lit(max(min_overlap, 1)))


# Sets, or rows holding them, that one cell of a token compares with each other: a
# token in the prefixes of more is cut into blocks of this many, up to MOST_SMALL_BLOCKS
# of them.  Beyond that blocks grow to as many times this size, because every row is
# repeated for each block it meets.
TOKEN_BLOCK_SETS = 256
MOST_SMALL_BLOCKS = 16


class SetLinks(NamedTuple):
    """Linked pairs of distinct sets, and the rows that hold each set.

    ``pairs``: ``set_a, set_b`` (set keys), ``rows_a, rows_b`` (rows of the left
    and right input holding them), ``intersection_size, union_size, weight``.
    ``left`` and ``right``: the input rows, with ``key`` in place of ``set``;
    both are the same table when a table was joined with itself.
    """

    pairs: DataFrame
    left: DataFrame
    right: DataFrame


def _ordered_sets(left: DataFrame, right: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The distinct sets, with as many rows as hold each: ``key, set, rows_a, rows_b`` and ``key, tokens, n, rows_a, rows_b``.

    ``tokens`` are numbers, rarest first.  Those that only one set holds are negative.
    """
    rows = left.select(SET, F.lit(1).alias("_a"), F.lit(int(right is None)).alias("_b"))
    if right is not None:
        rows = rows.unionByName(right.select(SET, F.lit(0).alias("_a"), F.lit(1).alias("_b")))
    counted = rows.where(F.size(SET) > 0).groupBy(SET).agg(F.sum("_a").alias("rows_a"), F.sum("_b").alias("rows_b"))
    # Written once: the keys and numbers must not change between the reads that follow.
    sets = checkpointed(counted.select(F.monotonically_increasing_id().alias("key"), SET, "rows_a", "rows_b"))
    tokens = sets.select("key", "rows_a", "rows_b", F.explode(SET).alias("tok"))
    numbered = tokens.groupBy("tok").agg(F.count(F.lit(1)).alias("f")).withColumn("_id", F.monotonically_increasing_id())
    numbers = checkpointed(numbered.select("tok", "f", F.when(F.col("f") == 1, -1 - F.col("_id")).otherwise(F.col("_id")).alias("number")))
    ordered = (
        tokens.join(numbers, "tok")
        .groupBy("key", "rows_a", "rows_b")
        .agg(F.array_sort(F.collect_list(F.struct("f", "number"))).alias("_order"))
    )
    return sets, checkpointed(ordered.select("key", F.col("_order.number").alias("tokens"), F.size("_order").alias("n"), "rows_a", "rows_b"))


def _prefix_rows(units: DataFrame, threshold: float, min_overlap: int) -> DataFrame:
    """One row per unit and token of its prefix, with the token's place; tokens that no other unit holds are left out."""
    need = F.greatest(F.ceil(decimal_literal(threshold) * F.col("n")).cast("int"), F.lit(max(min_overlap, 1)))
    prefix = F.slice("tokens", 1, F.greatest(F.col("n") - need + 1, F.lit(0)))
    return units.select("*", F.posexplode(prefix).alias("pos", "tok")).where((F.col("tok") >= 0) | ~F.col("alone")).drop("alone")


def _similar_units(
    left: DataFrame, right: DataFrame | None, threshold: float, inclusive: bool, min_overlap: int, size_tolerance: int | None
) -> DataFrame:
    """Pairs of units whose sets pass the threshold, scored where they meet, so that no pair is shuffled.

    A unit has a ``key``, the ``tokens`` of its set and their number ``n``, the
    ``load`` it adds to a cell, and whether it is ``alone`` in holding its set;
    its other columns are handed on as ``<name>_a`` and ``<name>_b``.  Without
    ``right`` every pair of different units comes once.
    """
    self_join = right is None
    rows_a = _prefix_rows(left, threshold, min_overlap)
    rows_b = rows_a if self_join else _prefix_rows(right, threshold, min_overlap)
    loads = rows_a.select("tok", F.col("load").alias("_a"), (F.col("load") if self_join else F.lit(0)).alias("_b"))
    if not self_join:
        loads = loads.unionByName(rows_b.select("tok", F.lit(0).alias("_a"), F.col("load").alias("_b")))
    loads = loads.groupBy("tok").agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))

    def blocks(load: str) -> Column:
        small = F.least(F.ceil(F.col(load) / F.lit(TOKEN_BLOCK_SETS)), F.lit(MOST_SMALL_BLOCKS))
        return F.greatest(small, F.ceil(F.col(load) / F.lit(TOKEN_BLOCK_SETS * MOST_SMALL_BLOCKS)), F.lit(1)).cast("int")

    # A file, whose size Spark knows: few tokens are crowded, and the rows needn't move to learn which.
    crowded = stored(loads.where(F.greatest("_a", "_b") > TOKEN_BLOCK_SETS).select("tok", blocks("_a").alias("_ga"), blocks("_b").alias("_gb")), "crowded_tokens")

    def cells(rows: DataFrame, own: str, other: str, first: Column, last: Column) -> DataFrame:
        sized = rows.drop("load").join(crowded, "tok", "left").fillna(1, ["_ga", "_gb"])
        placed = sized.withColumn(own, F.pmod(F.xxhash64("key"), F.col("_ga" if own == "block_a" else "_gb")).cast("int"))
        return placed.select("*", F.explode(F.sequence(first, last)).alias(other)).drop("_ga", "_gb")

    # A table joined with itself needs only the cells on and above the diagonal.
    a = cells(rows_a, "block_a", "block_b", F.col("block_a") if self_join else F.lit(0), F.col("_gb") - 1).alias("a")
    b = cells(rows_b, "block_b", "block_a", F.lit(0), F.col("block_b") if self_join else F.col("_ga") - 1).alias("b")

    na, nb = F.col("a.n"), F.col("b.n")
    cond = F.lit(True)
    for name in ("tok", "block_a", "block_b"):
        cond = cond & (F.col(f"a.{name}") == F.col(f"b.{name}"))
    if self_join:
        cond = cond & ((F.col("a.block_a") < F.col("a.block_b")) | (F.col("a.key") < F.col("b.key")))
    if size_tolerance is not None:
        cond = cond & (F.abs(na - nb) <= size_tolerance)
    # When this token is the first one shared, only the tokens from here on can be.
    needed = _least_overlap(na + nb, threshold, inclusive, min_overlap)
    cond = cond & (F.least(na - F.col("a.pos"), nb - F.col("b.pos")) >= needed)
    # Emit each pair once: at the first token the two sets share.
    cond = cond & ~F.arrays_overlap(F.slice("a.tokens", 1, F.col("a.pos")), F.slice("b.tokens", 1, F.col("b.pos")))

    inter = F.size(F.array_intersect("a.tokens", "b.tokens"))
    handed = [
        F.col(f"{side}.{name}").alias(f"{name}_{side}")
        for side, units in (("a", left), ("b", left if self_join else right))
        for name in units.columns if name not in ("tokens", "n", "load", "alone")
    ]
    return a.join(b, cond & (inter >= needed)).select(*handed, inter.alias("intersection_size"), (na + nb - inter).alias("union_size"))


def link_sets(
    left: DataFrame,
    right: DataFrame | None = None,
    *,
    threshold: float,
    inclusive: bool = False,
    min_overlap: int = 1,
    size_tolerance: int | None = None,
) -> SetLinks:
    """Pairs of distinct sets whose Jaccard score passes the threshold.

    ``left`` and ``right`` hold rows with a column ``set``: distinct, sorted
    tokens.  With ``right`` the pairs are ordered, left then right (a set
    present on both sides pairs with itself); without it, every unordered pair
    comes once, a set pairing with itself included.  A score passes when it is
    above ``threshold``, or at least it when ``inclusive``; the sets must also
    share ``min_overlap`` tokens and, with ``size_tolerance``, differ in size
    by at most that much.  Rows with a null or empty set link with nothing.
    """
    if threshold <= 0 and inclusive and min_overlap <= 0:
        raise ValueError("a threshold of 0 links every pair; use all_pairs instead")
    self_join = right is None
    sets, ordered = _ordered_sets(left, right)
    units = ordered.select("key", "tokens", "n", F.lit(1).alias("load"), F.lit(True).alias("alone"), "rows_a", "rows_b")
    a, b = units.where("rows_a > 0").drop("rows_b"), units.where("rows_b > 0").drop("rows_a")
    a, b = a.withColumnRenamed("rows_a", "rows"), b.withColumnRenamed("rows_b", "rows")
    found = _similar_units(a, None if self_join else b, threshold, inclusive, min_overlap, size_tolerance).where("key_a != key_b")
    columns = ["set_a", "set_b", "rows_a", "rows_b", "intersection_size", "union_size"]
    scored = found.withColumnsRenamed({"key_a": "set_a", "key_b": "set_b"}).select(*columns)
    same = ordered.where((F.col("rows_a") > 0) & (F.col("rows_b") > 0) & _links_itself(threshold, inclusive, min_overlap)).select(
        F.col("key").alias("set_a"), F.col("key").alias("set_b"), "rows_a", "rows_b",
        F.col("n").alias("intersection_size"), F.col("n").alias("union_size"),
    )
    # Written once: every use of the pairs would join the sets again.
    pairs = checkpointed(scored.unionByName(same).withColumn("weight", F.col("intersection_size") / F.col("union_size")))
    keys = sets.select(SET, "key")
    keyed = checkpointed(left.join(keys, SET).drop(SET))
    return SetLinks(pairs, keyed, keyed if self_join else checkpointed(right.join(keys, SET).drop(SET)))


def _links_itself(threshold: float, inclusive: bool, min_overlap: int) -> Column:
    """Whether a set of ``n`` tokens passes with itself."""
    return F.col("n") >= _least_overlap(F.col("n") * 2, threshold, inclusive, min_overlap)


def similar_rows(
    left: DataFrame, right: DataFrame | None = None, *, threshold: float, inclusive: bool = False,
    min_overlap: int = 1, size_tolerance: int | None = None,
) -> DataFrame:
    """Pairs of rows whose sets pass as in :func:`link_sets`: ``a, b, weight``.

    ``a`` and ``b`` hold the columns of the two rows but ``set``.  Without
    ``right`` every pair of rows with different ``id`` comes once, in no order.

    The rows of a set travel with it, at most ``EXPANSION_GROUP_ROWS`` together,
    and pairs leave the task that finds them as result rows.  A frequent token can
    link the square of the sets that hold it, which is never written or shuffled here.
    """
    self_join = right is None
    sets, ordered = _ordered_sets(left, right)

    def units(table: DataFrame, rows: str, alone: Column) -> DataFrame:
        parts = F.ceil(F.col(rows) / F.lit(EXPANSION_GROUP_ROWS))
        columns = [c for c in table.columns if c != SET]
        held = (
            table.withColumn("_row", F.monotonically_increasing_id())
            .join(sets.select(SET, "key", parts.alias("_parts")), SET)
            .groupBy("key", F.pmod(F.col("_row"), F.col("_parts")).alias("_part"))
            .agg(F.collect_list(F.struct(*columns)).alias("rows"))
        )
        return checkpointed(held.join(ordered, "key").select(
            F.monotonically_increasing_id().alias("key"), "tokens", "n", F.size("rows").alias("load"), alone.alias("alone"), "rows"
        ))

    if self_join:
        a, b = units(left, "rows_a", F.col("rows_a") <= EXPANSION_GROUP_ROWS), None
    else:
        alone = (F.col("rows_a") == 0) | (F.col("rows_b") == 0)
        a, b = units(left, "rows_a", alone), units(right, "rows_b", alone)
    found = _similar_units(a, b, threshold, inclusive, min_overlap, size_tolerance)

    def row_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.explode("rows_a").alias("a"), "rows_b", "weight").select("a", F.explode("rows_b").alias("b"), "weight")

    pairs = row_pairs(found.withColumn("weight", F.col("intersection_size") / F.col("union_size")))
    if not self_join:
        return pairs
    inside = a.where((F.col("load") > 1) & _links_itself(threshold, inclusive, min_overlap)).select(
        F.col("rows").alias("rows_a"), F.col("rows").alias("rows_b"), F.lit(1.0).alias("weight"))
    return pairs.where("a.id != b.id").unionByName(row_pairs(inside).where("a.id < b.id"))


# Rows per salt group when a domain set held by many rows is joined back to
# its rows: a set pair whose sides hold m_a and m_b rows is cut into cells of
# at most this many rows per side, so one task emits at most its square.
EXPANSION_GROUP_ROWS = 2048


def _crowded(rows: DataFrame, set_col: str, group_rows: int) -> DataFrame:
    """Sets held by more than ``group_rows`` rows, with the number of groups their rows are cut into."""
    counts = rows.groupBy(F.col(set_col).alias("set_x")).agg(F.count(F.lit(1)).alias("_m"))
    return counts.where(F.col("_m") > group_rows).select("set_x", F.ceil(F.col("_m") / F.lit(group_rows)).cast("int").alias("_g"))


def expand_pairs(pairs: DataFrame, left: DataFrame, right: DataFrame, group_rows: int | None = None) -> DataFrame:
    """Join set pairs back to the rows holding each set.

    ``pairs`` holds ``set_a, set_b`` (any key type) and any payload, ``left``
    holds ``set_a`` and ``right`` holds ``set_b`` plus their row columns.
    Returns one row per pair row, left row of ``set_a`` and right row of
    ``set_b``; a null key matches nothing.

    The output of a pair is the product of its row counts, which can dwarf its
    input when a set is held by many rows (a family of identical records), and
    adaptive execution sizes tasks by input bytes only.  Pairs whose sets are
    held by at most ``group_rows`` rows take two plain joins; the others, where
    there are any, are cut into a grid: each side's rows get a salt, deterministic for
    a deterministic input, the pair is repeated for every cell of salts, and
    the rows meet cell by cell, so one task emits at most ``group_rows``
    squared rows however large the family.
    """
    group_rows = group_rows or EXPANSION_GROUP_ROWS
    crowded = checkpointed(
        _crowded(left, "set_a", group_rows).withColumn("_left", F.lit(True))
        .unionByName(_crowded(right, "set_b", group_rows).withColumn("_left", F.lit(False)))
    )
    if crowded.isEmpty():
        return pairs.join(left, "set_a").join(right, "set_b")
    ga = crowded.where("_left").select(F.col("set_x").alias("set_a"), F.col("_g").alias("_ga"))
    gb = crowded.where("not _left").select(F.col("set_x").alias("set_b"), F.col("_g").alias("_gb"))
    sized = pairs.join(ga, "set_a", "left").join(gb, "set_b", "left").fillna(1, ["_ga", "_gb"])
    small = (F.col("_ga") == 1) & (F.col("_gb") == 1)

    plain = sized.where(small).drop("_ga", "_gb").join(left, "set_a").join(right, "set_b")

    cells = (
        sized.where(~small)
        .withColumn("_sa", F.explode(F.sequence(F.lit(0), F.col("_ga") - 1)))
        .withColumn("_sb", F.explode(F.sequence(F.lit(0), F.col("_gb") - 1)))
        .drop("_ga", "_gb")
    )
    salted_a = (
        left.withColumn("_row", F.monotonically_increasing_id())
        .join(ga, "set_a")
        .select(*left.columns, F.pmod(F.col("_row"), F.col("_ga")).cast("int").alias("_sa"))
    )
    salted_b = (
        right.withColumn("_row", F.monotonically_increasing_id())
        .join(gb, "set_b")
        .select(*right.columns, F.pmod(F.col("_row"), F.col("_gb")).cast("int").alias("_sb"))
    )
    # A side of one group has the single salt 0 and needs no numbering.
    whole_a = left.join(ga, "set_a", "left_anti").withColumn("_sa", F.lit(0))
    whole_b = right.join(gb, "set_b", "left_anti").withColumn("_sb", F.lit(0))
    rows_a = salted_a.unionByName(whole_a)
    rows_b = salted_b.unionByName(whole_b)
    cell_key = ["set_a", "set_b", "_sa", "_sb"]
    with_a = cells.join(rows_a, ["set_a", "_sa"])
    # Distinct cells, so a pair given twice is expanded twice, not four times.
    with_b = cells.select(*cell_key).distinct().join(rows_b, ["set_b", "_sb"])
    gridded = with_a.join(with_b, cell_key).drop("_sa", "_sb")
    return plain.unionByName(gridded)


def bipartite_edges(
    sources: DataFrame, targets: DataFrame, *, threshold: float, inclusive: bool = False, min_overlap: int = 1,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Edges from every ``sources`` row to every ``targets`` row whose sets pass the threshold.

    Both inputs hold ``id`` and ``set`` (distinct, sorted tokens).  Repeated
    rows repeat edges.  Returns ``source, target, weight``, plus each ``carry``
    column of the two rows as ``source_<c>`` and ``target_<c>``.
    """
    sources, targets = sources.select("id", SET, *carry), targets.select("id", SET, *carry)
    pairs = similar_rows(sources, targets, threshold=threshold, inclusive=inclusive, min_overlap=min_overlap)
    carried = [F.col(f"{row}.{c}").alias(f"{end}_{c}") for c in carry for row, end in (("a", "source"), ("b", "target"))]
    return pairs.select(F.col("a.id").alias("source"), F.col("b.id").alias("target"), "weight", *carried)


def capped_bipartite_edges(
    sources: DataFrame, targets: DataFrame, *, threshold: float, k: int, inclusive: bool = False
) -> DataFrame:
    """The ``k`` best edges per source id of :func:`bipartite_edges`.

    Best means highest weight, then smaller target.  Every source row with
    the same set has the same candidates, so the best ``k`` are chosen per set
    before expanding to source rows; a large family of identical sets then
    costs ``k`` rows per member instead of one per pair.  The cap is applied
    again per source id, whose rows may hold different sets.
    """
    links = link_sets(sources, targets, threshold=threshold, inclusive=inclusive)
    dst = links.right.select(F.col("id").alias("target"), F.col("key").alias("set_b"))
    # All rows of a target set score alike, so only its k smallest ids can be among the best.
    smallest = Window.partitionBy("set_b").orderBy("target")
    dst = dst.withColumn("_rank", F.row_number().over(smallest)).where(F.col("_rank") <= k).drop("_rank")
    per_set = links.pairs.join(dst, "set_b").select("set_a", "target", "weight")
    per_set = top_k(per_set, "set_a", k)
    src = links.left.select(F.col("id").alias("source"), F.col("key").alias("set_a"))
    expanded = per_set.join(src, "set_a").select("source", "target", "weight")
    return top_k(expanded, "source", k)


def top_k(edges: DataFrame, key: str, k: int) -> DataFrame:
    """Keep the ``k`` rows of highest weight per ``key``, ties by smaller target.

    Identical rows count separately.  Spark plans ``row_number() <= k`` with a
    partial group limit before the shuffle, so a hot key is cut down on the map
    side.
    """
    w = Window.partitionBy(key).orderBy(F.desc("weight"), F.asc("target"))
    return edges.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def ordered_pair_edges(
    records: DataFrame, *, threshold: float, inclusive: bool = True, min_overlap: int = 2,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Each pair of record rows with different ids once, from smaller to larger id.

    ``records`` holds ``id`` and ``set``.  Rows with equal ids never pair and
    repeated ids repeat edges.  Returns ``src, dst, weight``, plus each
    ``carry`` column of the two rows as ``src_<c>`` and ``dst_<c>``.
    """
    rows = records.select("id", SET, *carry)
    pairs = similar_rows(rows, threshold=threshold, inclusive=inclusive, min_overlap=min_overlap)
    first = F.col("a.id") < F.col("b.id")
    ends = {"src": F.when(first, F.col("a")).otherwise(F.col("b")), "dst": F.when(first, F.col("b")).otherwise(F.col("a"))}
    carried = [end[c].alias(f"{name}_{c}") for c in carry for name, end in ends.items()]
    return pairs.select(F.least("a.id", "b.id").alias("src"), F.greatest("a.id", "b.id").alias("dst"), "weight", *carried)


def pair_edges(links: SetLinks, carry: Sequence[str] = ()) -> DataFrame:
    """The edges of :func:`ordered_pair_edges` from a table linked with itself."""
    carry = list(carry)
    a = links.left.select(F.col("id").alias("id_a"), F.col("key").alias("set_a"), *[F.col(c).alias(f"_a_{c}") for c in carry])
    b = links.right.select(F.col("id").alias("id_b"), F.col("key").alias("set_b"), *[F.col(c).alias(f"_b_{c}") for c in carry])
    ia, ib = F.col("id_a"), F.col("id_b")
    same = F.col("set_a") == F.col("set_b")
    expanded = expand_pairs(links.pairs, a, b).where((~same & (ia != ib)) | (same & (ia < ib)))
    a_first = ia < ib
    carried = []
    for c in carry:
        ca, cb = F.col(f"_a_{c}"), F.col(f"_b_{c}")
        carried += [F.when(a_first, ca).otherwise(cb).alias(f"src_{c}"), F.when(a_first, cb).otherwise(ca).alias(f"dst_{c}")]
    return expanded.select(F.least(ia, ib).alias("src"), F.greatest(ia, ib).alias("dst"), "weight", *carried)


def symmetric_edges(
    records: DataFrame,
    *,
    threshold: float,
    size_tolerance: int | None = 5,
    self_loops: bool = True,
) -> DataFrame:
    """Both directions of every linked pair of records, plus one self-loop per record.

    ``records`` holds unique ``id`` and ``set``.  A pair links when its
    Jaccard score is above ``threshold`` and, with ``size_tolerance``, the set
    sizes differ by at most that much.  Self-loops have weight 1.0.
    Returns ``src, dst, weight``.
    """
    pairs = similar_rows(records.select("id", SET), threshold=threshold, size_tolerance=size_tolerance)
    directions = F.array(
        F.struct(F.col("a.id").alias("src"), F.col("b.id").alias("dst")), F.struct(F.col("b.id").alias("src"), F.col("a.id").alias("dst"))
    )
    edges = pairs.select(F.explode(directions).alias("_e"), "weight").select("_e.src", "_e.dst", "weight")
    if self_loops:
        loops = records.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(1.0).alias("weight"))
        edges = edges.unionByName(loops)
    return edges


def all_pairs(records: DataFrame) -> DataFrame:
    """Every pair of record rows with ``a.id < b.id``, scored: the brute-force baseline.

    The output grows with the square of the input; it exists to check the
    similarity joins and for threshold-free scoring of small tables.
    """
    a = records.select(F.col("id").alias("src"), F.col(SET).alias("set_a"))
    b = records.select(F.col("id").alias("dst"), F.col(SET).alias("set_b"))
    pairs = a.join(b, F.col("src") < F.col("dst"))
    return pairs.select("src", "dst", *jaccard_columns(F.col("set_a"), F.col("set_b")))


def domain_bucket(domains: Column, buckets: int = 100, seed: int = 42) -> Column:
    """Bucket of a domain list: ``h32(seed, sorted list joined by ';') mod buckets``.

    Equal lists always share a bucket; different lists meet by chance only.
    """
    text = F.array_join(F.array_sort(domains), ";")
    return F.pmod(h32(seed, text), F.lit(buckets)).cast("int")


def bucket_edges(
    sources: DataFrame, targets: DataFrame, *, threshold: float = 0.7, buckets: int = 100
) -> DataFrame:
    """Lossy blocking: keep only the similar pairs whose rows share a hash bucket.

    Inputs hold ``id``, ``domains`` (the list that is hashed) and ``set``.
    Pairs in different buckets give nothing however similar they are, so the
    result is a subset of :func:`bipartite_edges`.  The bucket becomes part of
    every token, so rows of different buckets share none and never meet.
    """
    def inside(rows: DataFrame) -> DataFrame:
        # Through an array of one, so the bucket is computed once a row and not once a token.
        bucket = F.array(domain_bucket(F.col("domains"), buckets).cast("string"))
        within = F.flatten(F.transform(bucket, lambda b: F.transform(SET, lambda token: F.concat_ws(":", b, token))))
        return checkpointed(rows.select("id", within.alias(SET)))

    return bipartite_edges(inside(sources), inside(targets), threshold=threshold)
