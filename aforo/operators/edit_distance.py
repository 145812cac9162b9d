"""An exact similarity join for small edit distances that avoids comparing all pairs.

If a text is split into k + 1 segments, k edits leave at least one intact and near its original
position (Li et al., Pass-Join, 2011). Texts that share such a segment form a *block*, and only
texts in the same block can match. However, institution names share long substrings, so some blocks
are oversized on both sides. These are split further before joining: the shared segment is removed,
which keeps matching pairs within k edits, and the remainder is segmented again until the blocks
are small. The number of comparisons stays linear in the number of texts and no match is lost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aforo.operators.conform import union_batches
from aforo.operators.joins import lookup_join
from aforo.sinks.scratch import materialize_with_metrics

_SMALL_BLOCK_SIZE = 32


def find_similar_pairs(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    max_edits: int,
    block_limit: int = _SMALL_BLOCK_SIZE,
) -> DataFrame:
    """Return ``probe``/``target`` pairs with equal ``keys`` and ``distance`` up to ``max_edits``.

    Both inputs must be deduplicated and have the ``keys`` columns and a non-null ``text``. A block
    is joined once either of its sides has at most ``block_limit`` texts.
    """
    entries = union_batches(
        df.select(*keys, "text", F.lit(is_probe).alias("is_probe"))
        for df, is_probe in ((probes, True), (targets, False))
    ).withColumns({"block": F.xxhash64(F.lit(0), *keys), "rest": F.col("text")})

    candidates = []
    while True:
        entries, metrics = materialize_with_metrics(
            _with_block_sizes(
                _split_into_segments(entries, keys, max_edits), max_edits, block_limit
            ),
            crowded=F.count_if("crowded"),
        )
        candidates.append(_join_candidates(entries.filter("NOT crowded"), keys))
        if not metrics["crowded"]:
            break
        entries = entries.filter("crowded").distinct()

    return (
        union_batches(candidates)
        .withColumn("distance", F.levenshtein("probe", "target", max_edits))
        .filter("distance >= 0")
        .distinct()
    )


def _split_into_segments(
    entries: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Extract each target segment, and each probe substring that could match one, as a block."""
    num_segments = max_edits + 1
    # At most `segment` edits precede a segment and the rest follow it, which bounds its shift.
    probe_specs = [
        (segment, shift, shift + suffix_delta)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        for suffix_delta in range(segment - max_edits, max_edits - segment + 1)
    ]
    target_specs = [(segment, 0, 0) for segment in range(num_segments)]

    def to_sql_array(specs: list[tuple[int, int, int]]) -> str:
        return f"array({', '.join(f'struct{spec}' for spec in specs)})"

    specs_sql = (
        f"if(is_probe, {to_sql_array(probe_specs)}, {to_sql_array(target_specs)})"
    )
    return (
        entries.selectExpr("*", f"inline({specs_sql}) AS (piece, shift, surplus)")
        .selectExpr("*", "length(rest) - surplus AS size")
        .selectExpr(
            "*",
            f"int(piece * size DIV {num_segments}) + shift AS start",
            f"int((piece + 1) * size DIV {num_segments}) + shift AS stop",
        )
        .filter("size >= 0 AND start >= 0 AND stop <= length(rest)")
        .selectExpr(
            *keys,
            "text",
            "is_probe",
            "xxhash64(block, size, piece, substring(rest, start + 1, stop - start)) AS block",
            "concat(left(rest, start), substring(rest, stop + 1)) AS rest",
        )
    )


def _with_block_sizes(
    entries: DataFrame, max_edits: int, block_limit: int
) -> DataFrame:
    """Keep blocks present on both sides, flagging oversized ones with enough text left to split."""
    block_stats = (
        entries.groupBy("block")
        .agg(
            F.expr("count_if(is_probe) AS probes"),
            F.expr("count_if(NOT is_probe) AS targets"),
            F.expr("max(if(is_probe, 0, length(rest))) AS longest"),
        )
        .filter("probes > 0 AND targets > 0")
        .selectExpr(
            "block",
            "probes <= targets AS fewer_probes",
            f"least(probes, targets) > {block_limit} AND longest > {max_edits} AS crowded",
        )
    )
    return lookup_join(entries, block_stats, ["block"], ["text"], "inner")


def _join_candidates(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each block's larger side, which may be any size, to its smaller side as the lookup."""
    join_keys = ["block", *keys]
    lookup_df = entries.filter("is_probe = fewer_probes").selectExpr(
        *join_keys, "text AS other"
    )
    pairs = lookup_join(
        entries.filter("is_probe != fewer_probes"),
        lookup_df,
        join_keys,
        ["text"],
        "inner",
    )
    return pairs.selectExpr(
        *keys,
        "if(is_probe, text, other) AS probe",
        "if(is_probe, other, text) AS target",
    )
