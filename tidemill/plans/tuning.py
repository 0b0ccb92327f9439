"""Named tuning profiles for joins: the settings each strategy needs.

A profile is only a mapping of SQL settings.  Jobs apply it through
``tidemill.session.isolated_session`` (for DataFrames they read themselves)
or ``tidemill.session.settings`` (around an action on a caller's DataFrame).
"""

from __future__ import annotations

MIB = 1024 * 1024

_ADAPTIVE = "spark.sql.adaptive."


def untuned() -> dict[str, object]:
    """Plain sort-merge join: no skew split, no broadcast, no partition coalescing."""
    return {
        "spark.sql.adaptive.enabled": True,
        _ADAPTIVE + "skewJoin.enabled": False,
        _ADAPTIVE + "coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        _ADAPTIVE + "autoBroadcastJoinThreshold": -1,
    }


def skew_split(advisory_bytes: int, skew_threshold_bytes: int, partitions: int, factor: float = 5.0) -> dict[str, object]:
    """Shuffled join whose oversized partitions adaptive execution splits into advisory-size pieces.

    A partition is skewed when it exceeds both ``factor`` times the median and
    ``skew_threshold_bytes``; ``partitions`` must be large enough that one hot
    key's partition stands out from the median.
    """
    conf = untuned()
    conf.update(
        {
            _ADAPTIVE + "skewJoin.enabled": True,
            _ADAPTIVE + "forceOptimizeSkewedJoin": True,
            _ADAPTIVE + "skewJoin.skewedPartitionFactor": factor,
            _ADAPTIVE + "skewJoin.skewedPartitionThresholdInBytes": int(skew_threshold_bytes),
            _ADAPTIVE + "advisoryPartitionSizeInBytes": int(advisory_bytes),
            "spark.sql.shuffle.partitions": int(partitions),
        }
    )
    return conf


def broadcast_under(limit_bytes: int = 100 * MIB) -> dict[str, object]:
    """Broadcast a join side whose estimated size is under ``limit_bytes``, at planning or run time.

    Should the side outgrow the limit, the join falls back to a shuffled join
    with skewed partitions split, so a hot key never lands whole on one task.
    """
    conf = untuned()
    conf.update(
        {
            "spark.sql.autoBroadcastJoinThreshold": int(limit_bytes),
            _ADAPTIVE + "autoBroadcastJoinThreshold": int(limit_bytes),
            _ADAPTIVE + "skewJoin.enabled": True,
        }
    )
    return conf


def auto_partitions(advisory_bytes: int = 128 * MIB, input_bytes: int = 0) -> dict[str, object]:
    """Start with many shuffle partitions and let adaptive execution merge them to ``advisory_bytes``.

    ``parallelismFirst`` is off so the advisory size, not the core count,
    decides the final partition count; skewed partitions are split.  Partitions
    are only ever merged, so there are at first twice as many as ``input_bytes``
    needs, and 4,096 at least.
    """
    initial_partitions = max(4096, -(-2 * int(input_bytes) // int(advisory_bytes)))
    conf = untuned()
    conf.update(
        {
            _ADAPTIVE + "skewJoin.enabled": True,
            _ADAPTIVE + "coalescePartitions.enabled": True,
            _ADAPTIVE + "coalescePartitions.parallelismFirst": False,
            _ADAPTIVE + "coalescePartitions.initialPartitionNum": initial_partitions,
            _ADAPTIVE + "advisoryPartitionSizeInBytes": int(advisory_bytes),
            "spark.sql.shuffle.partitions": initial_partitions,
        }
    )
    return conf


def fixed_partitions(n: int) -> dict[str, object]:
    """Exactly ``n`` shuffle partitions, never coalesced."""
    conf = untuned()
    conf.update({"spark.sql.shuffle.partitions": int(n)})
    return conf


def skew_thresholds(input_bytes: int, partitions: int) -> tuple[int, int]:
    """Advisory and skew-threshold bytes sized from the shuffled input.

    The advisory size is the mean partition size, between 4 KiB and Spark's
    64 MiB default; a partition counts as skewed above four times it, at most
    Spark's 256 MiB default.  At production scale both reach the defaults.
    """
    advisory = min(max(input_bytes // max(partitions, 1), 4 * 1024), 64 * MIB)
    return advisory, min(4 * advisory, 256 * MIB)
