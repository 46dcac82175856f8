"""Size-based broadcast join helpers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 16 << 20
# Tables with one row per ticker get a higher limit: broadcasting avoids shuffling full histories.
MAX_TICKER_BROADCAST_BYTES = 48 << 20


def is_broadcastable(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Check whether ``df`` is small enough to broadcast.

    Size is measured as serialized JSON. This executes the plan, so pass a materialized DataFrame.
    """
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return size_bytes <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Broadcast a materialized ``df`` if :func:`is_broadcastable`; otherwise the join shuffles."""
    return F.broadcast(df) if is_broadcastable(df, max_bytes) else df
