"""Mix sources to target weights using weighted sampling without replacement.

Each source contributes as many full epochs as fit in its target. The remainder is filled in order
of exponential keys, -ln(u) / quality, which samples documents with probability proportional to
their quality weights (Efraimidis and Spirakis, 2006). The cumulative sum over a large source is
distributed across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnan,
    isnull,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from crowdtone.llm.execution import stage
from crowdtone.llm.ordering import RangePartitioner, with_total_before
from crowdtone.llm.rows import pack_rows, text_or_empty, unpack_rows
from crowdtone.operators.joins import SkewAwareLookup
from crowdtone.storage.workspace import scratch_folder

_READ_COLUMNS = ("doc_id", "text", "source")
_MIN_QUALITY = 1e-12


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(r"\S++")).cast("long")


def prose_quality() -> Column:
    """Return a heuristic quality weight that falls steeply with the fraction of non-letters."""
    non_letter_count = regexp_count(text_or_empty(), lit(r"[^\p{L}\s]"))
    return F.pow(1 - try_divide(non_letter_count, length("text")), 4)


def cyclic_source_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``.

    Sources are ordered by code point, with null last.
    """
    with scratch_folder(documents.sparkSession) as scratch_dir:
        sources = stage(documents.select(_source_key()).distinct(), scratch_dir)
        pattern_index = (col("before") % len(pattern)).cast("int")
        weight = lit([float(weight) for weight in pattern])[pattern_index].alias(
            "weight"
        )
        return stage(
            with_total_before(sources, ["group"], lit(1)).select("group.source", weight)
        )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Add each row's ``size``, ``source_size``, ``target`` and number of ``copies`` in the mix.

    A budget of ``volume`` times the total size is allocated to sources by ``weights`` (source,
    weight). Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources. Each source ends up within half a document of its target.

    ``size`` defaults to ``word_count`` and ``quality`` to ``prose_quality``. A null or negative
    size counts as 0, and rows whose quality is not a positive number are sampled last. Null is a
    valid source. A source with no positive weight or with zero size gets no copies. Duplicate rows
    are separate documents and are sampled consecutively. The mix is deterministic for a given
    ``seed``.

    Null and empty texts have a word count of 0. Texts are never truncated, and empty input gives
    empty output. Other columns pass through unless their names collide with the added columns.
    """
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    quality = (prose_quality() if quality is None else quality).cast("double")
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    sampling_key = -log(uniform) / greatest(nanvl(quality, lit(0.0)), lit(_MIN_QUALITY))
    packed_df = pack_rows(documents, group=_source_key(), draw=sampling_key, size=size)
    with scratch_folder(documents.sparkSession) as scratch_dir:
        keys = stage(packed_df.drop("row"), scratch_dir)
        sources = _compute_source_targets(
            keys, weights, volume, max_epochs, scratch_dir
        )
        cumulative_df = RangePartitioner(keys, ["group", "draw"]).with_total_before(
            packed_df, col("size")
        )
    plan_df = SkewAwareLookup(sources).join(
        cumulative_df, sources, ["group"], ["before"]
    )
    epochs = floor(coalesce(try_divide("target", "source_size"), lit(0)))
    remainder = col("target") - epochs * col("source_size")
    midpoint = col("before") - col("source_start") + col("size") / 2
    copies = (epochs + (midpoint < remainder).cast("int")).cast("int")
    return unpack_rows(plan_df, "size", "source_size", "target", copies=copies)


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    **metrics: Column,
) -> DataFrame:
    """Return the input rows unchanged, each repeated as many times as ``plan_mix`` specifies.

    ``metrics`` may supply the ``size`` and ``quality`` expressions.
    """
    packed_df = pack_rows(
        documents, **{name: col(name) for name in _READ_COLUMNS}, **metrics
    )
    metric_cols = {name: col(name) for name in metrics}
    plan_df = plan_mix(packed_df, weights, volume, max_epochs, seed, **metric_cols)
    return unpack_rows(
        plan_df.select("row", explode(array_repeat(lit(True), col("copies"))))
    )


def _source_key() -> Column:
    """Return a null-safe join key for ``source`` that sorts nulls last."""
    return struct(isnull("source").alias("unknown"), "source").alias("group")


def _compute_source_targets(
    keys: DataFrame,
    weights: DataFrame,
    volume: float,
    max_epochs: float,
    scratch_dir: str,
) -> DataFrame:
    """Return each source's size, its target and the cumulative size of the preceding sources."""
    sizes = keys.groupBy("group").agg(F.sum("size").alias("source_size"))
    valid_weights = weights.filter((col("weight") > 0) & ~isnan("weight")).select(
        _source_key(), "weight"
    )
    source_weights = valid_weights.groupBy("group").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = stage(
        sizes.join(source_weights, "group", "left").fillna(0.0, ["weight"]), scratch_dir
    )
    cap = col("source_size") * float(max_epochs)
    target = least(cap, col("weight") * _size_per_weight(sources, cap, volume))
    cumulative_df = with_total_before(sources, ["group"], col("source_size"))
    start_offset = col("before").alias("source_start")
    return stage(
        cumulative_df.select(
            "group", "source_size", target.alias("target"), start_offset
        )
    )


def _size_per_weight(sources: DataFrame, cap: Column, volume: float) -> float:
    """Compute the target size per unit of weight by water-filling.

    The excess from capped sources is redistributed until no further source reaches its cap.
    """
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= col("weight") * level
        remaining_budget = F.sum("source_size") * float(volume) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        level_expr = try_divide(
            remaining_budget, F.sum(when(~is_capped, col("weight")))
        )
        [[num_capped, next_level]] = sources.select(
            count_if(is_capped), level_expr
        ).collect()
        if num_capped <= prev_num_capped or next_level is None:
            return level
        level, prev_num_capped = next_level, num_capped
