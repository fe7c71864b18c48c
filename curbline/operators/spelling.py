"""Exact similarity join for names at Levenshtein distance 1."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from curbline.functions.names import quoted


def find_one_edit_pairs(
    left: DataFrame, right: DataFrame, name_col: str, keys: Sequence[str], out: str
) -> DataFrame:
    """Pair each distinct ``name_col`` value in ``left`` with those in ``right`` at edit distance 1, aliased as ``out``.

    An edit inserts, deletes or substitutes one code point, and both names must have the same ``keys``. Each name is
    exploded into itself and its single-deletion variants. A substitution yields equal variants at the same position,
    and an insertion yields a variant equal to the other name. This allows an equi-join that matches only near-identical
    names, however many share a prefix or suffix. Only hashes are shuffled for that join; candidate pairs are then
    verified against the original strings.
    """
    group_cols = [quoted(key) for key in keys]
    name_col = quoted(name_col)
    length_filtered = left.filter(
        length(name_col) <= right.select(F.max(length(name_col)) + 1).scalar()
    )
    id_sql = f"xxhash64({', '.join([*group_cols, name_col])})"
    left_names = length_filtered.selectExpr(*group_cols, name_col, f"{id_sql} AS _id")
    right_names = right.selectExpr(
        *group_cols, f"{name_col} AS {quoted(out)}", f"{id_sql} AS _other_id"
    )

    left_variants = _deletion_variants(left_names, group_cols, name_col)
    right_variants = _deletion_variants(
        right_names, group_cols, quoted(out)
    ).withColumnRenamed("_gap", "_their_gap")
    # Force a sort-merge join: Spark's size estimate ignores the many variants per name, so it could wrongly broadcast.
    candidate_ids = (
        left_variants.join(right_variants.hint("merge"), "_variant")
        .filter("_gap = _their_gap OR _gap = 0 OR _their_gap = 0")
        .select("_id", "_other_id")
        .distinct()
    )
    pairs = candidate_ids.join(left_names, "_id").join(
        right_names, ["_other_id", *keys]
    )
    return pairs.filter(f"levenshtein({name_col}, {quoted(out)}, 1) = 1").select(
        *group_cols, name_col, quoted(out)
    )


def _deletion_variants(names: DataFrame, keys: list[str], name_col: str) -> DataFrame:
    """Return one hashed variant per name and 1-based deletion position ``_gap``; 0 means the unmodified name."""
    variant = f"left({name_col}, _gap - 1) || substr({name_col}, _gap + 1)"
    exploded = names.selectExpr(
        "*", f"explode(sequence(0, length({name_col}))) AS _gap"
    )
    return exploded.selectExpr(
        "*", f"xxhash64({', '.join([*keys, variant])}) AS _variant"
    )
