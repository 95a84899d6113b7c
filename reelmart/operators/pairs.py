"""Find pairs that co-occur in several groups without enumerating all pairs of the largest groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.keys import skew_safe_join
from reelmart.operators.ranking import top_per_group
from reelmart.sources.scratch import checkpoint


def find_frequent_pairs(
    left: DataFrame, right: DataFrame, group_column: str, min_groups: int
) -> DataFrame:
    """Return (group, left member, right member) for every co-occurrence of pairs sharing at least ``min_groups`` groups.

    ``left`` and ``right`` hold distinct (group, member) rows with different member column names. Less
    frequent pairs may also be returned, so the caller must count and filter.

    Members of fewer than ``min_groups`` groups cannot qualify and are filtered out first. Then each left
    member's ``min_groups - 1`` largest groups are deferred. A qualifying pair must also co-occur in
    another group, so candidates are generated only from the other groups and then looked up in
    the deferred ones. This avoids a Cartesian product within a single huge group.
    """
    (left_member,), (right_member,) = (
        set(side.columns) - {group_column} for side in (left, right)
    )
    left, right = _filter_frequent_members(left, left_member, min_groups), checkpoint(
        _filter_frequent_members(right, right_member, min_groups)
    )
    group_sizes = right.groupBy(group_column).agg(F.expr("count(*) AS _crowd"))
    deferred = top_per_group(
        skew_safe_join(left, group_sizes, [group_column]),
        [left_member],
        f"_crowd DESC, {group_column}",
        min_groups - 1,
        "_rank",
    )
    deferred = checkpoint(deferred.select(group_column, left_member))

    pairs = checkpoint(
        skew_safe_join(
            left.join(deferred, [group_column, left_member], "left_anti"),
            right,
            [group_column],
        )
    )
    deferred_candidates = skew_safe_join(
        pairs.select(left_member, right_member).distinct(), deferred, [left_member]
    )
    return pairs.unionByName(
        deferred_candidates.join(right, [group_column, right_member], "left_semi")
    )


def _filter_frequent_members(
    df: DataFrame, member_column: str, min_groups: int
) -> DataFrame:
    return skew_safe_join(
        df,
        df.groupBy(member_column).count().filter(f"count >= {min_groups}"),
        [member_column],
        "left_semi",
    )
