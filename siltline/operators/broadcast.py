"""Broadcast join hints based on measured DataFrame size."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from siltline.functions.names import quoted_col
from siltline.functions.values import row_sum_ignoring_nulls
from siltline.session import checkpoint

# Session config key and default for the size limit on this module's broadcast hints.
MAX_BYTES_SETTING = "spark.siltline.maxBroadcastBytes"
DEFAULT_MAX_BYTES = 32 * 2**20

_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is within the size limit.

    Spark estimates an aggregate's size from its input, so it would shuffle a large table to join
    it with only a few groups. Above the limit, the join falls back to a shuffle and adaptive query
    execution handles skewed keys.
    """
    return prepare_join_side(df)[0]


def prepare_join_side(df: DataFrame) -> tuple[DataFrame, bool]:
    """Like :func:`broadcast_if_small`, but also return whether the DataFrame will be broadcast."""
    max_bytes = int(df.sparkSession.conf.get(MAX_BYTES_SETTING, str(DEFAULT_MAX_BYTES)))
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(observation, F.sum(_row_bytes(df.schema)).alias("bytes"))
    )
    is_small = (observation.get["bytes"] or 0) <= max_bytes
    return F.broadcast(checkpointed_df) if is_small else checkpointed_df, is_small


def _row_bytes(schema: StructType) -> Column:
    sizes = [F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(schema)).cast("long")]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(F.octet_length(quoted_col(field.name)))
        elif not isinstance(field.dataType, AtomicType):
            sizes.append(F.octet_length(quoted_col(field.name).cast("string")))
    return row_sum_ignoring_nulls(sizes)
