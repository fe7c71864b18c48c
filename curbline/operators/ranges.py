"""Range join between addresses and the house-number ranges of their street.

Joining on the street alone would compare every address with every segment of its street in a single task. Instead, the
join key includes the street side and a slot (a bucket or block of house numbers), which spreads a long street across
tasks. A typical range is exploded into every 128-number bucket it overlaps, and each address probes its own bucket.
The rare wider ranges use blocks of about a million numbers, which caps replication at about 2,000 rows per range.
An address also probes its block if a small lookup table marks that block as occupied.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from curbline.functions.names import quoted
from curbline.operators.skew import HotKeySalter
from curbline.workspace import checkpoint, checkpoint_and_check_broadcastable

Bounds = tuple[str, str]

_BUCKET_BITS = 7
_BLOCK_BITS = 20
_IS_WIDE_RANGE_SQL = f"_to - _from >= {64 << _BUCKET_BITS}"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
# Track occupied slots by a 20-bit fingerprint of the join key, capping the broadcast at about a million integers.
_MARK_MASK = 2**20 - 1


def explode_street_sides(
    segments: DataFrame, odd_range: Bounds, even_range: Bounds
) -> DataFrame:
    """Return one row per street side with non-null, ordered bounds, adding ``odd`` (1 or 0), ``low`` and ``high``."""
    odd_bounds, even_bounds = (
        ", ".join(map(quoted, side)) for side in (odd_range, even_range)
    )
    return segments.selectExpr(
        "*", f"stack(2, 1, {odd_bounds}, 0, {even_bounds}) AS (odd, low, high)"
    ).filter("low <= high")


@dataclass(frozen=True)
class AddressIndex:
    """A join index of house-number ranges. ``keys`` are the columns that identify a street.

    Unless materialized with :meth:`stored`, the index is a lazy plan and Spark chooses the join strategy by its size.
    """

    keys: Sequence[str]
    entries: DataFrame
    blocks_in_use: DataFrame
    strategy: str | None = None

    @classmethod
    def of_ranges(cls, sides: DataFrame, keys: Sequence[str]) -> "AddressIndex":
        """Index the output of :func:`explode_street_sides`. An address matches every range that contains it."""
        entries = _explode_into_slots(_split_into_blocks(sides, keys))
        return cls(keys, entries, _get_occupied_blocks(entries, keys))

    @classmethod
    def of_owners(
        cls, sides: DataFrame, keys: Sequence[str], owner_col: str
    ) -> "AddressIndex":
        """Index ranges with ``owner_col`` as the only payload. An address matches each owner at most once.

        Each owner's ranges are trimmed to remove overlaps, so matches need no deduplication. The window partitions
        used for trimming are bounded in size because they contain only the distinct lower bounds within one block.
        """
        group_cols = [quoted(owner_col), *map(quoted, keys), "odd", "_block"]
        preceding_window = f"PARTITION BY {', '.join(group_cols)} ORDER BY _from {_PRECEDING_ROWS_FRAME}"
        subranges = (
            _split_into_blocks(sides, keys)
            .groupBy(*group_cols, "_from")
            .agg(expr("max(_to) AS _to"))
        )
        trimmed = subranges.selectExpr(
            *group_cols,
            f"greatest(_from, max(_to) OVER ({preceding_window}) + 1) AS _from",
            "_to",
        )
        return cls(
            keys,
            _explode_into_slots(trimmed.filter("_from <= _to")),
            _get_occupied_blocks(_explode_into_slots(subranges), keys),
        )

    def stored(self) -> "AddressIndex":
        """Materialize the index for reuse, and use broadcast joins if its measured size allows."""
        entries, is_broadcastable = checkpoint_and_check_broadcastable(self.entries)
        return AddressIndex(
            self.keys,
            entries,
            _get_occupied_blocks(entries, self.keys),
            "broadcast" if is_broadcastable else "merge",
        )

    def contested(self) -> "AddressIndex":
        """Materialize the entries whose ranges may overlap. An address with multiple matches retains all of them.

        An entry is kept if it overlaps another in its slot, or if its block may contain a wide range.
        """
        slot_window = (
            f"PARTITION BY {', '.join(map(quoted, self.keys))}, _slot ORDER BY _from"
        )
        overlaps = f"_from <= max(_to) OVER ({slot_window} {_PRECEDING_ROWS_FRAME}) OR _to >= lead(_from) OVER ({slot_window})"
        block_key = _join_key_sql(
            self.keys, _slot("_slot & 1", _block("_from"), "true")
        )
        flagged = _flag_possible_matches(
            self.entries.selectExpr("*", f"{overlaps} AS _overlaps"),
            block_key,
            self.blocks_in_use,
            "_wide",
        )
        entries = checkpoint(
            flagged.filter("_overlaps OR _wide").drop("_overlaps", "_wide")
        )
        return AddressIndex(
            self.keys, entries, _get_occupied_blocks(entries, self.keys)
        )

    def screen(self, df: DataFrame, number: str) -> DataFrame:
        """Filter out rows whose slots are known to be empty, without shuffling ``df``. Useful for a sparse index."""
        bucket_key, block_key = (
            self._probe_key(number, in_block) for in_block in ("false", "true")
        )
        flagged = _flag_possible_matches(
            df, bucket_key, _get_occupied_slots(self.entries, self.keys), "_narrow"
        )
        return (
            _flag_possible_matches(flagged, block_key, self.blocks_in_use, "_wide")
            .filter("_narrow OR _wide")
            .drop("_narrow", "_wide")
        )

    def match(self, addresses: DataFrame, number: str) -> DataFrame:
        """Inner-join addresses to the entries on the same street and side whose range contains ``number``."""
        return self._join(self._probes(addresses, number), self.entries, number).drop(
            "_from", "_to"
        )

    def match_crowded(
        self, df: DataFrame, number: str, sample: DataFrame, salt: str
    ) -> DataFrame:
        """Run a skew-tolerant :meth:`match` on rows that cannot be pre-aggregated, where one address may dominate.

        If the index can be broadcast, ``df`` is not shuffled. Otherwise hot keys are detected from a ``sample`` of
        ``df`` and salted with the ``salt`` column; see :class:`~curbline.operators.skew.HotKeySalter`.
        """
        index = self if self.strategy else self.stored()
        if index.strategy == "broadcast":
            return index.match(df, number)
        probe_key = expr(index._probe_key(number))
        entry_key = expr(_join_key_sql(index.keys))
        salter = HotKeySalter(index._probes(sample, number).select(probe_key))
        probes = salter.scatter(
            index._probes(df, number).withColumn("_probe", probe_key), "_probe", salt
        )
        entries = salter.replicate(
            index.entries.withColumn("_slot", entry_key), "_slot"
        )
        return index._join(probes, entries, number, same_key="_probe = _slot").drop(
            "_probe", "_from", "_to"
        )

    def count_matches(
        self, addresses: DataFrame, number: str, out: str = "matches"
    ) -> DataFrame:
        """Add the number of matching entries, possibly zero, to each row. ``addresses`` must have distinct rows."""
        joined = self._join(
            self._probes(addresses, number), self.entries, number, "left"
        )
        return joined.groupBy(*map(quoted, addresses.columns)).agg(
            expr(f"count(_from) AS {quoted(out)}")
        )

    def _join(
        self,
        probes: DataFrame,
        entries: DataFrame,
        number: str,
        how: str = "inner",
        same_key: str | None = None,
    ) -> DataFrame:
        aliases = {key: f"_key_{position}" for position, key in enumerate(self.keys)}
        # Join on a single hash so Spark can use radix sort. Compare the street columns with inequalities, because
        # Catalyst would add an equality to the join key. Hashes do not compress, so the shuffled rows carry only
        # the hash inputs.
        conditions = [
            same_key
            or f"{self._probe_key(number)} = {_join_key_sql(aliases.values())}",
            f"{quoted(number)} >= _from AND {quoted(number)} <= _to",
            *(
                f"{quoted(key)} >= {alias} AND {quoted(key)} <= {alias}"
                for key, alias in aliases.items()
            ),
        ]
        entries = entries.hint(self.strategy) if self.strategy else entries
        joined = probes.join(
            entries.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
        )
        return joined.drop("_in_block", "_slot", *aliases.values())

    def _probes(self, addresses: DataFrame, number: str) -> DataFrame:
        """Return a bucket probe per address, plus a block probe (``_in_block``) if its block may be occupied."""
        flagged = _flag_possible_matches(
            addresses,
            self._probe_key(number, in_block="true"),
            self.blocks_in_use,
            "_wide",
        )
        in_block_flags = "if(_wide, array(false, true), array(false))"
        return flagged.selectExpr(
            "* EXCEPT (_wide)", f"explode({in_block_flags}) AS _in_block"
        )

    def _probe_key(self, number: str, in_block: str = "_in_block") -> str:
        """Return SQL for an address's join key: its block key if ``in_block`` is true, otherwise its bucket key."""
        number = quoted(number)
        dtypes = dict(self.entries.dtypes)
        street_keys = [f"try_cast({quoted(key)} AS {dtypes[key]})" for key in self.keys]
        slot = _slot(
            f"{number} & 1",
            f"if({in_block}, {_block(number)}, {_bucket_sql(number)})",
            in_block,
        )
        return f"xxhash64({', '.join(street_keys)}, {slot})"


def address_range_join(
    addresses: DataFrame,
    segments: DataFrame,
    keys: Sequence[str],
    number: str,
    odd_range: Bounds,
    even_range: Bounds,
) -> DataFrame:
    """Join each address to every segment with the same ``keys`` whose range on that side contains ``number``.

    Odd numbers are matched against the ``odd_range`` columns and even numbers against ``even_range``. Bounds are
    inclusive. Null or reversed bounds never match.
    """
    street_keys = [quoted(key) for key in keys]
    payload_cols = ", ".join(
        quoted(name) for name in segments.columns if name not in keys
    )
    bounds = (
        f"{quoted(name)} AS _bound_{position}"
        for position, name in enumerate([*odd_range, *even_range])
    )
    packed_segments = segments.selectExpr(
        *street_keys, *bounds, f"struct({payload_cols}) AS _segment"
    )
    index = AddressIndex.of_ranges(
        explode_street_sides(
            packed_segments, ("_bound_0", "_bound_1"), ("_bound_2", "_bound_3")
        ),
        keys,
    )
    packed_addresses = addresses.selectExpr(
        *street_keys, f"{quoted(number)} AS _number", "struct(*) AS _address"
    )
    return index.match(packed_addresses, "_number").select("_address.*", "_segment.*")


def _split_into_blocks(sides: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split ranges at block boundaries into subranges from ``_from`` to ``_to``, dropping rows with a null key."""
    valid_sides = sides.filter(
        " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
    )
    return valid_sides.selectExpr(
        "*", f"explode(sequence({_block('low')}, {_block('high')})) AS _block"
    ).selectExpr(
        "*",
        f"greatest(low, shiftleft(_block, {_BLOCK_BITS})) AS _from",
        f"least(high, shiftleft(_block + 1, {_BLOCK_BITS}) - 1) AS _to",
    )


def _explode_into_slots(subranges: DataFrame) -> DataFrame:
    bin_ids = f"if({_IS_WIDE_RANGE_SQL}, array(_block), sequence({_bucket_sql('_from')}, {_bucket_sql('_to')}))"
    slot = _slot("odd", "_stretch", _IS_WIDE_RANGE_SQL)
    exploded = subranges.selectExpr("*", f"explode({bin_ids}) AS _stretch")
    return exploded.selectExpr("* EXCEPT (odd, _block, _stretch)", f"{slot} AS _slot")


def _get_occupied_blocks(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _get_occupied_slots(entries.filter(_IS_WIDE_RANGE_SQL), keys)


def _get_occupied_slots(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    return entries.selectExpr(
        f"{_join_key_sql(keys)} & {_MARK_MASK} AS _mark"
    ).distinct()


def _flag_possible_matches(
    df: DataFrame, key: str, occupied_slots: DataFrame, out: str
) -> DataFrame:
    """Flag rows whose join ``key`` may be in ``occupied_slots``. Allows false positives but no false negatives."""
    joined = df.join(
        broadcast(occupied_slots), expr(f"_mark = {key} & {_MARK_MASK}"), "left"
    )
    return joined.selectExpr("* EXCEPT (_mark)", f"_mark IS NOT NULL AS {out}")


def _bucket_sql(number: str) -> str:
    return f"shiftright(bigint({number}), {_BUCKET_BITS})"


def _block(number: str) -> str:
    return f"shiftright(bigint({number}), {_BLOCK_BITS})"


def _slot(is_odd: str, stretch: str, is_block: str) -> str:
    """Return SQL for the slot ID of a bucket or block on one side of a street."""
    return f"{stretch} * 4 + if({is_block}, 2, 0) + ({is_odd})"


def _join_key_sql(keys: Iterable[str], slot: str = "_slot") -> str:
    """Return SQL that hashes the street ``keys`` and ``slot`` (by default the entry's own) into a join key."""
    return f"xxhash64({', '.join(map(quoted, keys))}, {slot})"
