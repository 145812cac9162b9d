"""Boilerplate line removal using a fixed-depth log template tree (based on He et al., 2017).

Each line is routed to a leaf by its token count and then its leading tokens; tokens containing a
digit take a wildcard branch. Within a leaf, fields that vary between lines become wildcards, which
gives each line's template. Lines whose template recurs across documents are dropped. A short line
must appear in several documents; for a long line, a *passage*, two are enough to rule out chance.

Templates are inferred from field frequencies within a leaf rather than by merging lines
sequentially, so the result is independent of row order. Small leaves are processed within a single
task, which shuffles their lines once at four bytes per field. Large leaves, even ones holding most
of the corpus, use aggregations and salted joins and produce the same result.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.llm.arrays import (
    Words,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    combine_hashes,
    find_run_offsets,
    from_binary_array,
    segment_ids,
    segment_positions,
    segment_sums,
)
from aforo.llm.batches import (
    Batches,
    add_columns,
    map_batches,
    quoted_col,
    slice_batches,
    unique_column_name,
)
from aforo.llm.chosen_path import ChosenPathConfig
from aforo.llm.tables import document_identity, select_keyed_texts, read_corpus_table
from aforo.operators.joins import null_safe_join, lookup_join
from aforo.sinks.scratch import discard, materialize

# Leaves that exceed either limit use distributed template inference.
SMALL_LEAF_LINES = 1 << 11
SMALL_LEAF_FIELDS = 1 << 18

_DOCUMENT_KEY = ["id", "version"]
_LINE_SCHEMA = (
    "id long, version long, line int, words int, leaf long, shape long, fields binary"
)
_TEMPLATE_SCHEMA = "shape long, template long, positions array<int>"
_SHINGLE_SCHEMA = "version long, shingles array<long>"
_WILDCARD = np.uint64(1)


@dataclass(frozen=True)
class TemplateTree:
    """Configuration for template inference and recurrence thresholds.

    The tree branches on ``depth`` leading tokens. Tokens containing a digit are wildcards unless
    they make up most of the line, in which case it is treated as data rather than a message.
    ``similarity`` is the fraction of a line's fields that stay constant, taking the most frequent
    in its leaf and at least ``depth + 1``; rarer fields become wildcards. A line with too few
    shared fields is its own template. A template is recurring if it appears in at least
    ``min_documents`` distinct texts.

    For lines with at least ``passage_words`` fields, two distinct texts are enough if they share
    the whole line or a template with that many constant fields.
    """

    depth: int = 2
    similarity: float = 0.6
    min_documents: int = 5
    passage_words: int = 10


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = False,
    text: str = "text",
    key: str = "doc_id",
    count_as: str = "lines_dropped",
    leave_to: ChosenPathConfig | None = None,
) -> DataFrame:
    """Remove lines matching recurring templates from ``text`` and add their count as ``count_as``.

    With ``keep_first``, each template is retained in the text with the smallest integer ``key``.
    Identical texts count as one document and get the same result, so exact duplicates do not cause
    each other's lines to be removed.

    ``leave_to`` is the config of a downstream near-duplicate join and requires ``keep_first``.
    A passage found in fewer than ``tree.min_documents`` texts is then retained in any text that the
    join matches to the passage's first text. Otherwise the join would miss those near-duplicates.

    Lines are split on line feeds. Remaining lines, including blank ones, are unchanged, and null
    texts stay null. All rows are preserved, including those with null or duplicate keys. Other
    columns are preserved too, except that an existing ``count_as`` column is replaced.
    """
    if leave_to and not keep_first:
        raise ValueError("Near copies can only be left to a join with keep_first")
    doc_key = document_identity(text, key)
    rows = select_keyed_texts(docs, text, key)
    id_col, version_col, dropped_col = (
        unique_column_name(docs, name) for name in (*_DOCUMENT_KEY, "dropped")
    )
    dropped_df = _find_recurring_lines(rows, tree, keep_first, leave_to).toDF(
        id_col, version_col, dropped_col
    )
    join_condition = [
        doc_key[0].eqNullSafe(F.col(id_col)),
        doc_key[1] == F.col(version_col),
    ]
    return (
        docs.join(dropped_df, join_condition, "left")
        .withColumn(text, _remove_lines(quoted_col(text), F.col(dropped_col)))
        .withColumn(
            count_as, F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("long")
        )
        .drop(id_col, version_col, dropped_col)
    )


def find_recurring_templates(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Return each ``template`` that ``drop_recurring_lines`` removes and its count of ``texts``.

    Templates are rendered as space-separated fields, with ``<*>`` for wildcards.
    """
    rows = select_keyed_texts(docs, text, key)
    templated_df, templates_df = _assign_templates(rows, tree)
    recurring_df = _select_recurring_templates(templated_df, tree)
    discard(templated_df)
    positions_df = templates_df.select("template", "positions").dropDuplicates(
        ["template"]
    )
    line = F.split_part("text", F.lit("\n"), F.col("line") + 1)
    is_wildcard = """
        NOT array_contains(positions, position)
        OR (token RLIKE '[0-9]' AND 2 * numeric <= size(tokens))
    """
    fields = F.expr(
        f"transform(tokens, (token, position) -> if({is_wildcard}, '<*>', token))"
    )
    return (
        null_safe_join(recurring_df, rows, _DOCUMENT_KEY)
        .withColumn("tokens", F.regexp_extract_all(line, F.lit(r"\S+"), 0))
        .select("template", "texts", "tokens")
        .dropDuplicates(["template"])
        .join(positions_df, "template", "left")
        .withColumn(
            "numeric", F.expr("size(filter(tokens, token -> token RLIKE '[0-9]'))")
        )
        .select(F.array_join(fields, " ").alias("template"), "texts")
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents, removing lines whose template appears in five or more distinct texts.

    For passages (lines of ten or more words), two distinct texts are enough.

    Columns: ``doc_id``, ``text`` and ``lines_dropped``.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return drop_recurring_lines(docs.select("doc_id", "text"))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining, lambda i: lines[i]), "\n")

    # Bind the split to a lambda argument so it runs once, even if a later filter is pushed down.
    cleaned_text = F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
    return F.when(line_numbers.isNull(), text).otherwise(cleaned_text)


def _find_recurring_lines(
    rows: DataFrame,
    tree: TemplateTree,
    keep_first: bool,
    leave_to: ChosenPathConfig | None,
) -> DataFrame:
    """Materialize the line numbers to drop for each affected document."""
    templated_df, templates_df = _assign_templates(rows, tree)
    recurring_df = _select_recurring_templates(templated_df, tree)
    first_texts_df = recurring_df.selectExpr(
        "template", "version AS first", f"texts < {tree.min_documents} AS rare"
    )
    template_key = F.explode(
        F.array_distinct(F.array_compact(F.array("template", "passage")))
    )
    lines_df = templated_df.select(
        *_DOCUMENT_KEY, "line", template_key.alias("template")
    )
    to_drop_df = lookup_join(
        lines_df, first_texts_df, ["template"], ["id", "line"], "inner"
    ).drop("template")
    if keep_first:
        to_drop_df = to_drop_df.filter("version != first")
    intermediates = [templated_df, templates_df, recurring_df]
    if leave_to:
        to_drop_df = materialize(to_drop_df)
        near_dups_df = _find_near_duplicates(rows, to_drop_df, leave_to)
        intermediates += [to_drop_df, near_dups_df]
        to_drop_df = lookup_join(
            to_drop_df, near_dups_df, near_dups_df.columns, ["id", "line"], "left_anti"
        )
    result_df = materialize(
        to_drop_df.groupBy(*_DOCUMENT_KEY).agg(F.collect_set("line").alias("dropped"))
    )
    discard(*intermediates)
    return result_df


def _find_near_duplicates(
    rows: DataFrame, to_drop_df: DataFrame, join: ChosenPathConfig
) -> DataFrame:
    """Materialize the pairs of a text and a ``rare`` passage's ``first`` text that ``join`` matches.

    Common boilerplate is removed before comparing, since the downstream join will not see it either.
    """
    pairs_df = materialize(
        to_drop_df.filter("rare").select("version", "first", "rare").distinct()
    )
    versions_df = pairs_df.select(
        F.explode(F.array("version", "first")).alias("version")
    ).distinct()
    common_df = (
        to_drop_df.filter("NOT rare")
        .groupBy("version")
        .agg(F.collect_set("line").alias("lines"))
    )
    texts_df = (
        lookup_join(rows, versions_df, ["version"], ["id"], "left_semi")
        .dropDuplicates(["version"])
        .join(common_df, "version", "left")
        .select("version", _remove_lines(F.col("text"), F.col("lines")).alias("text"))
    )
    shingles_df = materialize(
        map_batches(texts_df, partial(_compute_shingles, join), _SHINGLE_SCHEMA)
    )
    originals_df = shingles_df.toDF("first", "original")
    matches_df = materialize(
        lookup_join(
            pairs_df.join(shingles_df, "version"),
            originals_df,
            ["first"],
            ["version"],
            "inner",
        )
        .withColumn("shared", F.array_size(F.array_intersect("shingles", "original")))
        .filter(
            F.expr("shared / (size(shingles) + size(original) - shared)")
            >= join.threshold
        )
        .select(*pairs_df.columns)
    )
    discard(pairs_df, shingles_df)
    return matches_df


def _compute_shingles(join: ChosenPathConfig, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        tokens, offsets = join.sets(batch["text"])
        shingles = to_list_array(tokens.view(np.int64), offsets)
        yield pa.record_batch({"version": batch["version"], "shingles": shingles})


def _assign_templates(
    rows: DataFrame, tree: TemplateTree
) -> tuple[DataFrame, DataFrame]:
    """Materialize each line's ``template`` and nullable ``passage``.

    Also returns the output of ``_infer_templates``. Field hashes take as much space as the texts,
    so they are recomputed for template inference rather than materialized.
    """
    hashed_df = map_batches(rows, partial(_hash_lines, tree), _LINE_SCHEMA)
    lines_df = materialize(hashed_df.drop("fields"))
    templates_df = _infer_templates(lines_df, hashed_df, tree)
    lookup_df = templates_df.selectExpr(
        "shape", "template", "size(positions) AS constants"
    )
    passage_expr = f"""
        CASE WHEN constants >= {tree.passage_words} THEN template
             WHEN words >= {tree.passage_words} THEN shape END AS passage
    """
    templated_df = materialize(
        lookup_join(
            lines_df.drop("leaf"), lookup_df, ["shape"], ["id", "line"]
        ).selectExpr(
            *_DOCUMENT_KEY,
            "line",
            "coalesce(template, shape) AS template",
            passage_expr,
        )
    )
    discard(lines_df)
    return templated_df, templates_df


def _select_recurring_templates(
    templated_df: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Materialize the recurring templates with their count of ``texts`` and first occurrence.

    A passage counts as its own template unless a common template already covers it.
    """
    common_df = materialize(
        _filter_by_document_frequency(templated_df, tree.min_documents)
    )
    long_lines_df = templated_df.filter("passage IS NOT NULL")
    unmatched_df = lookup_join(
        long_lines_df,
        common_df.select("template"),
        ["template"],
        ["id", "line"],
        "left_anti",
    )
    passages_df = _filter_by_document_frequency(
        unmatched_df.withColumn("template", F.col("passage")), 2
    )
    recurring_df = materialize(common_df.unionByName(passages_df))
    discard(common_df)
    return recurring_df


def _filter_by_document_frequency(
    templated_df: DataFrame, min_documents: int
) -> DataFrame:
    first_occurrence = F.expr(
        "min(struct(id IS NULL AS unnamed, id, version, line)) AS first"
    )
    return (
        templated_df.groupBy("template", "version")
        .agg(F.min("id").alias("id"), F.min("line").alias("line"))
        .groupBy("template")
        .agg(F.count("*").alias("texts"), first_occurrence)
        .filter(F.col("texts") >= min_documents)
        .select("template", "texts", "first.id", "first.version", "first.line")
    )


def _hash_lines(tree: TemplateTree, batches: Batches) -> Batches:
    """Emit a row per non-blank line with its ``leaf``, whole-line (``shape``) and field hashes."""
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        offsets = words.lines.word_bounds
        word_counts = np.diff(offsets)
        position = segment_positions(offsets)
        is_wildcard = np.zeros(len(position), bool)
        digit_idx = np.flatnonzero(words.content - np.uint8(ord("0")) < 10)
        is_wildcard[np.searchsorted(words.starts, digit_idx, "right") - 1] = True
        is_wildcard &= np.repeat(
            2 * segment_sums(is_wildcard, offsets, int) <= word_counts, word_counts
        )

        fields = combine_hashes(
            np.where(is_wildcard, _WILDCARD, words.hashes), position
        )
        leaf = combine_hashes(
            segment_sums(fields * (position < tree.depth), offsets), word_counts
        )
        columns = {
            **dict(
                zip(
                    _DOCUMENT_KEY,
                    batch.select(_DOCUMENT_KEY).take(segment_ids(words.lines.bounds)),
                )
            ),
            "line": words.lines.numbers.astype(np.int32),
            "words": word_counts.astype(np.int32),
            "leaf": leaf.view(np.int64),
            "shape": segment_sums(fields, offsets).view(np.int64),
            "fields": to_binary_array(fields.astype(np.int32), offsets),
        }
        yield pa.record_batch(columns)


def _infer_templates(
    lines_df: DataFrame, hashed_df: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Infer and materialize the ``template`` for each line ``shape`` with enough shared fields."""
    can_recur = (F.col("lines") >= tree.min_documents) | (
        F.col("words") >= tree.passage_words
    )
    large_leaves_df = materialize(
        lines_df.groupBy("leaf", "words")
        .agg(F.count("*").alias("lines"), F.expr("min(shape) != max(shape) AS mixed"))
        .filter(f"lines > {SMALL_LEAF_LINES} OR lines * words > {SMALL_LEAF_FIELDS}")
        .select("leaf", (F.col("mixed") & can_recur).alias("voting"))
    )
    min_shared = F.ceil(F.col("words") * F.lit(tree.similarity).cast("decimal(7, 6)"))
    min_constants = F.greatest(min_shared.cast("int"), F.lit(tree.depth + 1)).alias(
        "constants"
    )

    def select_lines(leaves_df: DataFrame, how: str) -> DataFrame:
        selected_df = lookup_join(
            hashed_df, leaves_df.select("leaf"), ["leaf"], ["id", "line"], how
        )
        return selected_df.select("leaf", "shape", "words", min_constants, "fields")

    small_df = (
        select_lines(large_leaves_df, "left_anti")
        .repartition("leaf")
        .sortWithinPartitions("leaf", "shape")
    )
    templates_df = map_batches(
        small_df, partial(_infer_templates_in_partition, tree), _TEMPLATE_SCHEMA
    )
    intermediates = [large_leaves_df]
    if not (eligible_df := large_leaves_df.filter("voting")).isEmpty():
        large_templates_df, *scratch_dfs = _infer_templates_distributed(
            select_lines(eligible_df, "left_semi")
        )
        templates_df = templates_df.unionByName(large_templates_df)
        intermediates = intermediates + scratch_dfs
    result_df = materialize(templates_df)
    discard(*intermediates)
    return result_df


def _rebatch_by_leaf(batches: Batches) -> Batches:
    """Rebatch input sorted by ``leaf`` so that no leaf spans multiple batches."""
    pending = []
    for batch in slice_batches(batches):
        combined = pa.concat_batches([*pending, batch])
        if last_leaf_start := find_run_offsets(combined["leaf"].to_numpy())[-2]:
            yield combined.slice(0, last_leaf_start)
        pending = [combined.slice(last_leaf_start)]
    yield from pending


def _infer_templates_in_partition(tree: TemplateTree, batches: Batches) -> Batches:
    """Infer templates for small leaves. Input must be sorted by ``leaf`` and ``shape``."""
    for batch in _rebatch_by_leaf(batches):
        leaf, shape, word_counts = (
            batch[name].to_numpy() for name in ("leaf", "shape", "words")
        )
        leaf_offsets = find_run_offsets(leaf)
        unique_idx = find_run_offsets(leaf, shape)[:-1]
        starts = leaf_offsets[:-1]
        line_counts = np.diff(leaf_offsets)
        can_recur = (line_counts >= tree.min_documents) | (
            word_counts[starts] >= tree.passage_words
        )
        is_eligible = np.repeat(
            can_recur & (shape[starts] != shape[leaf_offsets[1:] - 1]), line_counts
        )
        if is_eligible.any():
            yield _infer_leaf_templates(batch.take(unique_idx[is_eligible[unique_idx]]))


def _infer_leaf_templates(shapes: pa.RecordBatch) -> pa.RecordBatch:
    """Infer templates from a batch containing every distinct shape of one or more leaves."""
    fields, offsets = from_binary_array(shapes["fields"], np.uint32)
    shape_idx = segment_ids(offsets)
    min_constants = shapes["constants"].to_numpy()
    field_keys = combine_hashes(
        shapes["leaf"].to_numpy().view(np.uint64)[shape_idx], fields
    )
    _, inverse, key_counts = np.unique(
        field_keys, return_inverse=True, return_counts=True
    )
    field_counts = key_counts[inverse]
    sorted_counts = np.sort(shape_idx << 32 | field_counts).astype(np.uint32)
    threshold = sorted_counts[np.maximum(offsets[1:] - min_constants, offsets[:-1])]
    has_template = (min_constants <= np.diff(offsets)) & (threshold > 1)
    is_constant = has_template[shape_idx] & (field_counts >= threshold[shape_idx])
    constant_offsets = lengths_to_offsets(
        segment_sums(is_constant, offsets, int)[has_template]
    )
    columns = {
        "shape": shapes["shape"].filter(has_template),
        "template": segment_sums(field_keys[is_constant], constant_offsets).view(
            np.int64
        ),
        "positions": to_list_array(
            segment_positions(offsets)[is_constant].astype(np.int32), constant_offsets
        ),
    }
    return pa.record_batch(columns)


def _infer_templates_distributed(
    lines_df: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return templates for leaves of any size, plus the two materialized tables they depend on."""
    distinct_df = lines_df.distinct()
    shapes_df = materialize(
        add_columns(distinct_df, F.col("fields"), "fields array<int>", _unpack_fields)
    )
    fields_df = shapes_df.select(
        "leaf", "shape", "constants", F.posexplode("fields").alias("position", "field")
    ).selectExpr("shape", "constants", "position", "xxhash64(leaf, field) AS field")
    field_counts_df = fields_df.groupBy("field").agg(F.count("*").alias("votes"))
    shared_fields_df = materialize(field_counts_df.filter("votes > 1"))
    constants_expr = (
        "filter(shared, entry -> entry.votes >= shared[constants - 1].votes)"
    )
    sorted_fields = F.sort_array(
        F.collect_list(F.struct("votes", "field", "position")), asc=False
    )
    templates_df = (
        lookup_join(fields_df, shared_fields_df, ["field"], ["shape"], "inner")
        .groupBy("shape", "constants")
        .agg(sorted_fields.alias("shared"))
        .filter("size(shared) >= constants")
        .selectExpr("shape", f"{constants_expr} AS kept")
        .selectExpr(
            "shape",
            "xxhash64(sort_array(kept.field)) AS template",
            "kept.position AS positions",
        )
    )
    return templates_df, shapes_df, shared_fields_df


def _unpack_fields(fields: pa.Array) -> list[pa.Array]:
    return [to_list_array(*from_binary_array(fields, np.int32))]
