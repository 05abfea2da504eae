"""Resample sources to target mixture weights using Poisson sampling with replacement."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtrace.llm.batches import make_row_udf, to_utf8_bytes
from ringtrace.llm.rows import pack_rows, uniform, unpack_rows
from ringtrace.plans.scratch import BROADCAST_BYTES, save
from ringtrace.plans.settings import get_shuffle_partitions
from ringtrace.plans.skew import skew_join

_COPIES_PER_RUN = 1000
# The tail probability beyond this many standard deviations is far below the resolution of a uniform draw.
_NUM_STDDEVS = 12


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return ``(source, size, share, rate)`` with the sampling rate each source needs to reach its target share.

    Shares are ``weights`` normalised over the sources present; a source without a weight gets a share of 0. If
    ``weights`` is omitted, shares are proportional to ``size ** (1 / temperature)``, which balances large and small
    sources. The mixture is ``epochs`` times the input size. A document's ``size`` defaults to its byte length plus one
    for the end-of-document marker. Null and negative sizes count as 0, and a source of size 0 gets a share of 0. A null
    source is treated as a regular source.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and epochs and weights finite and not negative"
        )
    size = (
        F.length(to_utf8_bytes("text")) + 1
        if size is None
        else F.greatest(size, F.lit(0))
    )
    source_sizes = (
        docs.select("source", size.alias("size"))
        .groupBy("source")
        .agg(F.sum("size").alias("size"))
    )
    weight = F.pow("size", 1 / temperature)
    if weights is not None:
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = F.coalesce(F.when(F.col("size") == 0, 0.0), *weight_cases, F.lit(0.0))
    weighted = save(
        source_sizes.withColumn("weight", weight),
        size=F.sum("size"),
        weight=F.sum("weight"),
    )
    share = F.col("weight") / (weighted.totals["weight"] or 1.0)
    rate = F.coalesce(
        F.try_divide(share * (epochs * float(weighted.totals["size"] or 0)), "size"),
        F.lit(0.0),
    )
    return weighted.rows.select(
        "source", "size", share.alias("share"), rate.alias("rate")
    )


def poisson_steps(mean: float) -> dict:
    """Return the Poisson CDF as ``steps``, starting at count ``least`` and truncated to counts that can be sampled."""
    if mean == 0:
        return {"least": 0, "steps": []}
    half_width = _NUM_STDDEVS * (math.sqrt(mean) + 1)
    counts = np.arange(max(0, int(mean - half_width)), int(mean + half_width) + 1)
    # Consecutive probabilities differ by a factor of mean / count. Use log space to avoid underflow for large means.
    log_probs = np.concatenate([[0], np.cumsum(math.log(mean) - np.log(counts[1:]))])
    cdf = np.cumsum(np.exp(log_probs - log_probs.max()))
    return {"least": int(counts[0]), "steps": cdf[cdf < cdf[-1]] / cdf[-1]}


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, with_draws: bool = False
) -> DataFrame:
    """Replicate each row by a Poisson-distributed count with its source's ``rate`` as the mean, then shuffle.

    Counts and order depend only on ``seed``, ``doc_id`` and ``text``, so they are deterministic across partitionings
    and retries, and duplicate rows get the same count. Rows whose source has no rate are dropped. Copies keep all
    columns, including the id. ``with_draws`` adds ``rate``, ``copies``, ``copy_no`` (zero-based) and ``shuffle_key``,
    the sort key of the result.
    """
    spark = docs.sparkSession
    poisson_cdf = make_row_udf(
        spark, poisson_steps, "least bigint, steps array<double>"
    )(F.greatest("rate", F.lit(0.0)))
    cdf_table = save(
        rates.select(
            F.struct("source").alias("source"), "rate", poisson_cdf.alias("poisson")
        ),
        bytes=F.expr(
            "sum(128 + 8 * size(poisson.steps) + coalesce(octet_length(string(source.source)), 0))"
        ),
        rate=F.max("rate"),
    )
    lookup = (
        F.broadcast(cdf_table.rows)
        if (cdf_table.totals["bytes"] or 0) <= BROADCAST_BYTES
        else cdf_table.rows
    )
    packed = pack_rows(
        docs,
        F.struct("source").alias("source"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("hash"),
    )
    sampled = skew_join(
        packed.withColumn("draw", uniform("hash")), lookup, "source"
    ).selectExpr(
        "row",
        "hash",
        "rate",
        "poisson.least + size(filter(poisson.steps, step -> step <= draw)) AS copies",
    )
    chunks = sampled.selectExpr(
        "*",
        f"explode(if(copies > 0, sequence(0L, copies - 1, {_COPIES_PER_RUN}L), NULL)) AS done",
    )
    if (cdf_table.totals["rate"] or 0) > _COPIES_PER_RUN:
        # Repartition to spread the explode across tasks when a small source is heavily upsampled.
        chunks = chunks.repartition(get_shuffle_partitions(spark), "hash", "done")
    copies = chunks.selectExpr(
        "*",
        f"explode(sequence(done, least(done + {_COPIES_PER_RUN}, copies) - 1)) AS copy_no",
    )
    # Use the input partition id as a secondary sort key so the range partitioner can split many identical rows.
    keyed = copies.selectExpr(
        "*", "xxhash64(hash, copy_no) AS shuffle_key", "spark_partition_id() AS origin"
    )
    draw_cols = ("rate", "copies", "copy_no", "shuffle_key") if with_draws else ()
    return unpack_rows(keyed.orderBy("shuffle_key", "origin"), *draw_cols)
