"""Skew-aware joins, and per-key row counts for diagnosing join cardinality."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from gridlake.functions.expressions import aliased_exprs, quoted, quoted_list
from gridlake.operators.columns import (
    derive,
    select_columns,
    nan_to_null,
    require_distinct_names,
)
from gridlake.operators.skew import (
    HotKeys,
    find_hot_keys,
    group_partition_expr,
    get_hot_key_threshold,
    is_broadcastable,
    estimate_partitions_for_groups,
)

# Column names found on both sides, or a mapping from left names to right names.
JoinKeys = Sequence[str] | Mapping[str, str]

# Maximum number of tasks that the rows of one hot key are spread across.
MAX_SALTS = 1024


def normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    """Return the join keys as a mapping from left to right column names."""
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup table with its join keys and the suffixes for conflicting column names.

    ``is_unique`` declares that the table has no duplicate keys, which skips hot key detection.
    """

    table: DataFrame
    on: JoinKeys
    suffixes: tuple[str, str] = ("_x", "_y")
    is_unique: bool = False

    @property
    def fact_keys(self) -> tuple[str, ...]:
        """The join key columns of the fact table."""
        return tuple(normalize_join_keys(self.on))

    def hot_keys(self) -> HotKeys:
        """Find the hot keys of the lookup table."""
        lookup_keys = list(normalize_join_keys(self.on).values())
        return (
            HotKeys() if self.is_unique else find_hot_keys(self.table, lookup_keys)[0]
        )


def left_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    suffixes: tuple[str, str] = ("_x", "_y"),
    *,
    nulls_match: bool = True,
) -> DataFrame:
    """Left join two DataFrames, returning the columns of ``left`` followed by those of ``right``.

    A join key with the same name on both sides appears once. Any other conflicting column gets
    its side's suffix. A row with several matches produces one output row per match.
    """
    return left_join_all(left, [Lookup(right, on, suffixes)], nulls_match=nulls_match)


def left_join_all(
    facts: DataFrame,
    lookups: Sequence[Lookup],
    *,
    nulls_match: bool = True,
    group: str | None = None,
) -> DataFrame:
    """Left join every lookup on columns of ``facts``, equivalent to chained :func:`left_join` calls.

    These joins commute, but Spark does not reorder outer joins. Here shuffle joins run first,
    while the rows are still narrow; joins on the same keys share one shuffle; and lookups under
    Spark's broadcast threshold come last. Hot keys in the shuffle joins are salted.

    ``group`` names a column shared by several join keys. If its groups are small, the facts are
    shuffled only once, by that column, and the lookups are co-partitioned with them. The fact keys
    must then be deterministic across reads. Each task sorts its partition of all tables at once, so
    the partition count is sized to avoid spills, even beyond the session's shuffle partitions.
    """
    fact_names, *lookup_names = resolve_output_names(facts, lookups)
    shuffled = [lookup for lookup in lookups if not is_broadcastable(lookup.table)]
    grouped, n_partitions = _plan_grouped_joins(facts, lookups, shuffled, group)
    column_counts = Counter()
    for lookup in shuffled:
        if lookup not in grouped:
            column_counts[lookup.fact_keys] += len(lookup.table.columns)
    fact_hot_keys = dict(zip(column_counts, find_hot_keys(facts, *column_counts)))

    def get_join_order(lookup: Lookup) -> tuple:
        return (
            lookup not in shuffled + grouped,
            column_counts[lookup.fact_keys],
            lookup.fact_keys,
        )

    output_names = dict(zip(lookups, lookup_names))
    joined = left = facts.toDF(*fact_names.values())
    if n_partitions > _shuffle_partitions(facts):
        joined = joined.repartition(
            n_partitions, expr(group_partition_expr(joined, fact_names[group]))
        )
    for lookup in sorted(lookups, key=get_join_order):
        aliases = {
            name: output_names[lookup].get(name, f"_key_{name}")
            for name in lookup.table.columns
        }
        right = lookup.table.toDF(*aliases.values())
        keys = {
            fact_names[a]: aliases[b] for a, b in normalize_join_keys(lookup.on).items()
        }
        if lookup in grouped:
            group_key = {fact_names[group]: keys[fact_names[group]]}
            joined = _left_join_in_groups(joined, right, group_key, keys, nulls_match)
        elif lookup in shuffled:
            hot_keys = fact_hot_keys[lookup.fact_keys], lookup.hot_keys()
            if grouped:
                right = _replicate_to_groups(
                    left, right, fact_names[group], keys, *hot_keys, nulls_match
                )
                group_key = {fact_names[group]: "_group"}
                joined = _left_join_in_groups(
                    joined, right, group_key, keys, nulls_match
                ).drop("_group")
            else:
                joined = _skewed_left_join(joined, right, keys, *hot_keys, nulls_match)
        else:
            joined = joined.join(
                right, _build_join_condition(keys, nulls_match), "left"
            )
        joined = joined.drop(
            *set(aliases.values()) - set(output_names[lookup].values())
        )
    return select_columns(
        joined, chain(*(names.values() for names in [fact_names, *lookup_names]))
    )


def _plan_grouped_joins(
    facts: DataFrame,
    lookups: Sequence[Lookup],
    shuffled: Sequence[Lookup],
    group: str | None,
) -> tuple[list[Lookup], int]:
    """Return the lookups with ``group`` in their join key, and the partition count for joining by it.

    Returns no lookups unless one needs a shuffle, all groups are small and the group columns have
    the same data type.
    """
    candidates = [lookup for lookup in lookups if group in lookup.fact_keys]
    if not any(lookup in shuffled for lookup in candidates):
        return [], 0
    sides = [
        (facts, group),
        *(
            (lookup.table, normalize_join_keys(lookup.on)[group])
            for lookup in candidates
        ),
    ]
    # Equal values of different types hash differently.
    if len({df.schema[key].dataType for df, key in sides}) > 1:
        return [], 0
    n_partitions = estimate_partitions_for_groups(*sides)
    return (candidates, n_partitions) if n_partitions else ([], 0)


def _left_join_in_groups(
    left: DataFrame,
    right: DataFrame,
    group: Mapping[str, str],
    keys: Mapping[str, str],
    nulls_match: bool,
) -> DataFrame:
    """Left join on ``keys``, shuffling and sorting only by ``group`` so later joins can reuse both."""
    ((left_col, right_col),) = group.items()
    condition = expr(
        f"{group_partition_expr(left, left_col)} = {group_partition_expr(right, right_col)}"
    )
    for pair, null_safe in {
        (left_col, right_col): True,
        **dict.fromkeys(keys.items(), nulls_match),
    }.items():
        a, b = map(quoted, pair)
        # Wrap in coalesce because Spark would add a plain equality to the shuffle key.
        both_null = f"{a} IS NULL AND {b} IS NULL" if null_safe else "false"
        condition &= expr(f"coalesce({a} = {b}, {both_null})")
    return left.join(right.hint("merge"), condition, "left")


def _replicate_to_groups(
    left: DataFrame,
    right: DataFrame,
    group: str,
    keys: Mapping[str, str],
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys,
    nulls_match: bool,
) -> DataFrame:
    """Replicate each right row once for every left ``_group`` that contains its join key.

    The left side shuffles only a list of groups per key. A hot key's list is split into buckets.
    """
    n_buckets = left_hot_keys.n_rows // get_hot_key_threshold(left.sparkSession) + 1
    bucket_expr = f"if({left_hot_keys.test(list(keys))}, pmod(xxhash64({quoted(group)}), {n_buckets}), 0)"
    groups_by_key = left.groupBy(
        *map(quoted, keys), *aliased_exprs(_list_no=bucket_expr)
    ).agg(
        *aliased_exprs(
            _groups=f"collect_set({quoted(group)})",
            _has_null=f"any({quoted(group)} IS NULL)",
        )
    )
    flagged_right = derive(right, _is_found="true")
    joined = _skewed_left_join(
        groups_by_key, flagged_right, keys, left_hot_keys, right_hot_keys, nulls_match
    )
    return joined.filter("_is_found").selectExpr(
        *map(quoted, right.columns),
        "explode(if(_has_null, array_append(_groups, NULL), _groups)) AS _group",
    )


def _build_join_condition(keys: Mapping[str, str], nulls_match: bool) -> Column:
    operator = "<=>" if nulls_match else "="
    return expr(
        " AND ".join(f"{quoted(a)} {operator} {quoted(b)}" for a, b in keys.items())
    )


def resolve_output_names(
    facts: DataFrame, lookups: Sequence[Lookup]
) -> list[dict[str, str]]:
    """Map every retained column to its output name, for the facts and then for each lookup."""
    mappings = [{name: name for name in facts.columns}]
    for lookup in lookups:
        shared_keys = {b for a, b in normalize_join_keys(lookup.on).items() if a == b}
        added_cols = [name for name in lookup.table.columns if name not in shared_keys]
        conflicts = {name for names in mappings for name in names.values()} & set(
            added_cols
        )
        left, right = (
            {name: name + suffix for name in conflicts} for suffix in lookup.suffixes
        )
        mappings = [
            {source: left.get(name, name) for source, name in names.items()}
            for names in mappings
        ]
        mappings.append({name: right.get(name, name) for name in added_cols})
        require_distinct_names(name for names in mappings for name in names.values())
    return mappings


def _skewed_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Mapping[str, str],
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys,
    nulls_match: bool,
) -> DataFrame:
    """Left join with salting, spreading the hot keys of either side across many tasks."""
    salt_keys = {}
    if right_hot_keys:
        left, right = _salt_right_hot_keys(
            left, right, keys, right_hot_keys, nulls_match
        )
        salt_keys["_copy_no"] = "_right_copy_no"
    if left_hot_keys:
        left, right = _salt_left_hot_keys(left, right, keys, left_hot_keys)
        salt_keys["_salt"] = "_right_salt"
    joined = left.join(
        right, _build_join_condition({**keys, **salt_keys}, nulls_match), "left"
    )
    if right_hot_keys:
        joined = joined.filter("_is_copied IS NULL OR _right_copy_no IS NOT NULL")
    return joined.drop("_is_copied", *salt_keys, *salt_keys.values())


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _n_salts(df: DataFrame) -> int:
    return min(_shuffle_partitions(df), MAX_SALTS)


def _salt(df: DataFrame) -> str:
    """Build a SQL expression for a row's salt that is deterministic across task retries.

    Hashing the values spreads the rows of one input partition, and hashing the partition ID spreads
    identical rows from different partitions.
    """
    hashable_cols = quoted_list(name for name, dtype in df.dtypes if "<" not in dtype)
    return f"pmod(hash(spark_partition_id(), struct({hashable_cols})), {_n_salts(df)})"


def _salt_left_hot_keys(
    left: DataFrame, right: DataFrame, keys: Mapping[str, str], hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Salt left rows that have hot keys, and replicate the matching right rows for every salt."""
    n_salts = _n_salts(left)
    left_types = dict(left.dtypes)
    # Cast to the left key types because equal numbers of different types hash differently.
    cast_keys = {
        f"_as_left_{i}": f"try_cast({quoted(right_key)} AS {left_types[left_key]})"
        for i, (left_key, right_key) in enumerate(keys.items())
    }
    salt = f"if({hot_keys.test(list(keys))}, {_salt(left)}, 0)"
    exploded_salts = (
        f"explode(sequence(0, if({hot_keys.test(list(cast_keys))}, {n_salts - 1}, 0)))"
    )
    return (
        derive(left, _salt=salt),
        derive(derive(right, **cast_keys), _right_salt=exploded_salts).drop(*cast_keys),
    )


def _salt_right_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Mapping[str, str],
    hot_keys: HotKeys,
    nulls_match: bool,
) -> tuple[DataFrame, DataFrame]:
    """Salt right rows that have hot keys, and replicate the matching left rows for every salt.

    Only left rows guaranteed to match are replicated, so unmatched replicas can safely be dropped.
    """
    n_salts = _n_salts(left)
    is_hot = hot_keys.test(list(keys.values()))
    # One row per hot key, so at most MAX_HOT_KEYS rows are broadcast.
    hot_keys_df = select_columns(right.filter(is_hot), keys.values()).distinct()
    hot_key_flags = broadcast(derive(hot_keys_df, _is_copied="true"))
    flagged_left = left.join(
        hot_key_flags, _build_join_condition(keys, nulls_match), "left"
    )
    exploded_salts = f"explode(sequence(0, if(_is_copied, {n_salts - 1}, 0)))"
    return (
        derive(flagged_left.drop(*keys.values()), _copy_no=exploded_salts),
        derive(right, _right_copy_no=f"if({is_hot}, {_salt(right)}, 0)"),
    )


def salted_join(
    left: DataFrame, right: DataFrame, key: str, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting the left side's known hot keys across many tasks."""
    if not hot_keys:
        return left.join(right, key, how)
    left, right = _salt_left_hot_keys(left, right, {key: key}, hot_keys)
    right = right.withColumnRenamed("_right_salt", "_salt")
    return left.join(right, [key, "_salt"], how).drop("_salt")


def prepare_skew_join(facts: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that inner joins ``facts`` with another DataFrame, for use in a loop.

    Hot keys in ``facts`` are detected only once.
    """
    (hot_keys,) = find_hot_keys(facts, [key])
    return lambda right: salted_join(facts, right, key, hot_keys)


def keyed_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but null-safe and eligible for AQE skew splitting.

    Use it to join group aggregates back to their rows. Spark would run a plain join in the
    aggregation's stage, where adaptive execution cannot split a skewed partition. A null-safe
    key is partitioned differently, so this join gets its own stage, where splitting is possible.
    """
    aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    condition = _build_join_condition(aliases, nulls_match=True)
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], /, **totals: str
) -> DataFrame:
    """Add per-group SQL aggregates to each row. Unlike a window, a group need not fit in one task."""
    return keyed_join(
        df, df.groupBy(*map(quoted, keys)).agg(*aliased_exprs(**totals)), keys
    )


def build_range_filter(
    keys: DataFrame, column: str, n_ranges: int = 32
) -> Callable[[str], str]:
    """Return a builder of SQL predicates matching at least the given integer keys and null.

    The builder takes any column name. Unlike a semi join, range predicates are pushed down to the
    scan and enable file skipping. An outlier key gets its own range and does not widen the others.
    """
    key = quoted(column)
    min_key, max_key = keys.selectExpr(f"min({key})", f"max({key})").first()
    bucket_width = 1 if min_key is None else (max_key - min_key) // n_ranges + 1
    buckets = keys.filter(f"{key} IS NOT NULL").groupBy(
        expr(f"{key} DIV {bucket_width}")
    )
    bounds = sorted(buckets.agg(F.min(key), F.max(key)).collect())
    predicates = [
        "IS NULL",
        *(f"BETWEEN {lower} AND {upper}" for _, lower, upper in bounds),
    ]
    return lambda name: " OR ".join(
        f"{quoted(name)} {predicate}" for predicate in predicates
    )


def count_rows_by_join_key(
    left: DataFrame, right: DataFrame, on: JoinKeys
) -> DataFrame:
    """Count each side's rows per join key as ``n_left`` and ``n_right``, using the left key names.

    Null is treated as a regular key. This runs one aggregation and no join, so it stays cheap
    regardless of the join's fan-out.
    """
    key_mapping = normalize_join_keys(on)
    keys = [quoted(name) for name in key_mapping]
    combined = left.selectExpr(*keys, "true AS _is_left").union(
        right.selectExpr(*map(quoted, key_mapping.values()), "false")
    )
    count_exprs = aliased_exprs(
        n_left="count_if(_is_left)", n_right="count_if(NOT _is_left)"
    )
    return nan_to_null(combined).groupBy(*keys).agg(*count_exprs)
