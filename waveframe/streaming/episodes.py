"""Sessionize a stream of electrode dropouts into lead-off episodes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least
from pyspark.sql.streaming import StreamingQuery

from waveframe.functions.columns import floor_div, is_finite, explode_lead_voltages
from waveframe.model import LEAD_COLUMNS, SERIES_KEYS
from waveframe.operators.ordering import max_before, sum_before
from waveframe.sources.versions import Transaction, Store, Table
from waveframe.streaming.arrivals import explode_arrivals, first_arrivals
from waveframe.streaming.sink import commit_batches

# A gap of at least this many milliseconds between dropouts starts a new episode.
EPISODE_GAP_MS = 2000

# Stored episodes are split into periods (a multiple of the gap), so a batch recomputes only the periods it affects.
_PERIOD_MS = 300 * EPISODE_GAP_MS
_PERIOD_KEYS = [*SERIES_KEYS, "period"]

_SPAN_SCHEMA = "record_id bigint, lead_no int, period bigint, start_ms bigint, end_ms bigint, n_samples bigint"
DROPOUTS = Table("dropouts", _SPAN_SCHEMA)
EPISODES = Table("episodes", _SPAN_SCHEMA, _PERIOD_KEYS, along="period")


def start_lead_off_episodes(
    signals: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each series' episodes. Affected periods are overwritten, as a late dropout can merge two episodes."""
    has_dropout = is_finite("time_s") & ~least(*map(is_finite, LEAD_COLUMNS.values()))
    samples_df = signals.filter(has_dropout).select(
        "record_id", "sample_idx", "time_s", *LEAD_COLUMNS.values()
    )
    leads_df = explode_arrivals(first_arrivals(samples_df)).select(
        "record_id", "time_s", explode_lead_voltages()
    )
    dropouts_df = leads_df.filter(~is_finite("voltage")).withColumn(
        "ms", expr("floor(time_s * 1000 + 0.5D)")
    )
    dropouts_df = dropouts_df.withColumn("period", floor_div("ms", _PERIOD_MS))
    spans_df = dropouts_df.selectExpr(
        *_PERIOD_KEYS, "ms AS start_ms", "ms AS end_ms", "1L AS n_samples"
    )
    return commit_batches(
        spans_df, folder, _update_episodes, every, compact=[DROPOUTS, EPISODES]
    )


def read_lead_off_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return merge_spans(Store(spark, folder).read(EPISODES))


def merge_spans(
    spans_df: DataFrame, gap_ms: int = EPISODE_GAP_MS, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Merge spans with the same ``keys`` that overlap or are less than ``gap_ms`` apart."""
    with_max_end_df = max_before(
        _merge_span_groups(spans_df, keys, col("start_ms")),
        keys,
        "start_ms",
        col("end_ms"),
        "reached",
    )
    new_episode_flag = expr(f"int(reached IS NULL OR start_ms - reached >= {gap_ms})")
    return _merge_span_groups(
        sum_before(with_max_end_df, keys, "start_ms", new_episode_flag, "opened"),
        keys,
        col("opened") + new_episode_flag,
    )


def _update_episodes(batch: DataFrame, draft: Transaction) -> None:
    # Dropouts in one gap-sized bucket share an episode, so pre-aggregate a disconnected lead to a row per two seconds.
    new_spans_df = draft.write(
        DROPOUTS,
        _merge_span_groups(batch, _PERIOD_KEYS, floor_div("start_ms", EPISODE_GAP_MS)),
    )
    existing_df = draft.read(EPISODES, among=new_spans_df.select(_PERIOD_KEYS))
    draft.write(
        EPISODES, merge_spans(new_spans_df.unionByName(existing_df), keys=_PERIOD_KEYS)
    )


def _merge_span_groups(
    spans_df: DataFrame, keys: Sequence[str], group_key: Column
) -> DataFrame:
    merged_df = spans_df.groupBy(*keys, group_key.alias("group")).agg(
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.sum("n_samples").alias("n_samples"),
    )
    return merged_df.drop("group")
