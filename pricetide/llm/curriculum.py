"""Mix sources to target weights along a curriculum, using only DataFrame functions.

Training time runs from 0 to 1. A source's schedule defines how its weight changes over that time; its
integral, scaled to the source's target, is the cumulative demand for words from that source. The
source's documents are shuffled by seed and repeated once per epoch, and each is positioned at the
time when cumulative demand reaches its midpoint. Sorting by that position interleaves the sources.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from pricetide.llm.corpus import (
    KEY_COLUMNS,
    WORD_PATTERN,
    to_keyed_rows,
    restore_columns,
)
from pricetide.llm.steps import SaveFn, save_result, with_running_totals, working_tables
from pricetide.operators.skew import MAX_BROADCAST_ROWS, join_null_safe


@dataclass(frozen=True)
class Schedule:
    """A source's mean ``weight`` and its ``shape``: relative weights at evenly spaced times, linearly interpolated."""

    weight: float
    shape: tuple[float, ...] = (1.0, 1.0)

    def __post_init__(self):
        if (
            self.weight <= 0
            or len(self.shape) < 2
            or min(self.shape) < 0
            or max(self.shape) == 0
        ):
            raise ValueError(
                "A schedule needs a positive weight and two or more levels, none negative nor all zero"
            )

    def phases(self) -> Column:
        """Return one struct per linear phase: the share of demand already ``met``, initial ``rate`` and ``slope``."""
        areas = [(start + end) / 2 for start, end in pairwise(self.shape)]
        total_area = sum(areas)
        phases = (
            {
                "met": prior_area / total_area,
                "rate": start / total_area,
                "slope": (end - start) / total_area,
            }
            for prior_area, (start, end) in zip(
                accumulate(areas, initial=0), pairwise(self.shape)
            )
        )
        return array(
            *(
                struct(*(lit(value).alias(name) for name, value in phase.items()))
                for phase in phases
            )
        )


# High-weight sources peak at the start, medium-weight sources halfway, and low-weight sources at the end.
DEFAULT_SCHEDULES = (
    Schedule(5, (3, 2, 1)),
    Schedule(2, (1, 2, 1)),
    Schedule(1, (1, 1, 4)),
)


def plan_mix(
    docs: DataFrame,
    schedules: Sequence[Schedule] = DEFAULT_SCHEDULES,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each row of ``docs`` is sampled for training. Requires a ``source`` column.

    ``schedules`` are assigned round-robin to sources in code point order, nulls last. ``budget`` times the corpus
    word count is allocated by weight. Targets are capped at ``max_epochs`` epochs and the excess is redistributed.

    Returns each row's key, ``doc_id``, ``source``, ``size`` in words, its source's ``source_size`` and ``target``,
    the words ``taken``, and the ``positions`` of its copies. Documents are never split, so a source misses its
    target by at most half a document. Texts without words are never sampled. Duplicate rows count separately.
    """
    source = col("rest.source").cast("string")
    doc_sizes = to_keyed_rows(docs).select(
        *KEY_COLUMNS,
        "rest.doc_id",
        source.alias("source"),
        coalesce(_word_count(), lit(0)).alias("size")
    )
    sort_keys = [
        asc_nulls_last("source"),
        xxhash64(lit(seed), *KEY_COLUMNS),
        *KEY_COLUMNS,
    ]
    with working_tables(docs.sparkSession) as save:
        doc_sizes = save(doc_sizes)
        source_targets = save(
            _compute_source_targets(doc_sizes, schedules, budget, max_epochs, save)
        )
        if source_targets.count() <= MAX_BROADCAST_ROWS:
            source_targets = broadcast(source_targets)
        doc_offsets = with_running_totals(doc_sizes, sort_keys, save, ahead=col("size"))
        doc_offsets = join_null_safe(doc_offsets, source_targets, ["source"], "inner")

        midpoint = col("ahead") - col("source_ahead") + col("size") / 2
        epoch_midpoints = array(
            *(midpoint + epoch * col("source_size") for epoch in range(max_epochs))
        )
        sampled_midpoints = F.filter(
            epoch_midpoints, lambda offset: (offset < col("target")) & (col("size") > 0)
        )
        phases = array(*(schedule.phases() for schedule in schedules))[col("schedule")]
        positions = transform(
            sampled_midpoints,
            lambda offset: _time_at_share(offset / col("target"), phases),
        )
        sampled_words = F.size(sampled_midpoints) * col("size")
        return save_result(
            doc_offsets.select(
                *doc_sizes.columns,
                "source_size",
                "target",
                sampled_words.alias("taken"),
                positions.alias("positions")
            )
        )


def training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per document copy in ``plan``, with its ``epoch`` and ``position``, range-sorted by position.

    Ties are broken by ascending id. Rows with the same id, text and source are deduplicated; one supplies all copies.
    """
    copies = plan.select(
        *KEY_COLUMNS, "source", posexplode("positions").alias("epoch", "position")
    )
    join_keys = [*KEY_COLUMNS, "source_digest"]
    keyed_docs = to_keyed_rows(docs).withColumn(
        "source_digest", xxhash64(col("rest.source").cast("string"))
    )
    distinct_docs = keyed_docs.repartition(*join_keys).dropDuplicates(join_keys)
    scheduled_docs = copies.withColumn("source_digest", xxhash64("source")).join(
        distinct_docs, join_keys
    )
    return restore_columns(
        scheduled_docs.orderBy("position", *KEY_COLUMNS), docs, "epoch", "position"
    )


def _word_count() -> Column:
    return regexp_count("text", lit(WORD_PATTERN)).cast("long")


def _compute_source_targets(
    doc_sizes: DataFrame,
    schedules: Sequence[Schedule],
    budget: float,
    max_epochs: int,
    save: SaveFn,
) -> DataFrame:
    """Compute each source's ``schedule`` index, ``target`` and ``source_ahead`` (total words in preceding sources)."""
    size = col("source_size")
    weight = col("weight")
    sources = save(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = with_running_totals(
        sources, [asc_nulls_last("source")], save, turn=lit(1), source_ahead=size
    )
    sources = sources.withColumn(
        "schedule", (col("turn") % len(schedules)).cast("int")
    ).withColumn(
        "weight",
        lit([float(schedule.weight) for schedule in schedules])[col("schedule")],
    )
    total_words, total_weight = sources.agg(F.sum(size), F.sum(weight)).first()

    # Water-filling: sources reach their cap in order of size per unit weight. Treating the wrong prefix
    # as capped underestimates the words per unit weight left for the others, so take the maximum.
    running_totals = with_running_totals(
        sources, [size / weight, "turn"], save, full_words=size, full_weight=weight
    )
    remaining_words = budget * lit(total_words) - max_epochs * col("full_words")
    words_per_weight = running_totals.agg(
        F.max(remaining_words / (lit(total_weight) - col("full_weight")))
    ).first()[0]
    target = least(weight * lit(words_per_weight), (max_epochs * size).cast("double"))
    return sources.select(
        "source", "source_size", "source_ahead", "schedule", target.alias("target")
    )


def _time_at_share(share: Column, phases: Column) -> Column:
    """Return the time when a source's cumulative demand (quadratic within a phase) reaches ``share`` of its target."""
    phase_index = F.size(F.filter(phases, lambda phase: phase["met"] < share)) - 1
    phase = phases[phase_index]
    remaining_share = share - phase["met"]
    final_rate = sqrt(
        greatest(
            phase["rate"] * phase["rate"] + 2 * phase["slope"] * remaining_share,
            lit(0.0),
        )
    )
    return (phase_index + 2 * remaining_share / (phase["rate"] + final_rate)) / F.size(
        phases
    )
