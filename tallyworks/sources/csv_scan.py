"""Splittable CSV scan that assembles complete records and joins each to its file's header.

A quoted line break doesn't end a record, so a task starting mid-file must know whether it starts inside quotes. It
does if an odd number of preceding lines are unbalanced, i.e. have an odd quote count. One pass counts unbalanced lines
per split and captures each file's first line, and a prefix sum gives each split its initial quote state. Tasks then
assemble records locally, and only fragments of records that cross a split boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.csv import is_well_quoted, parse_fields
from tallyworks.operators.checks import require_empty
from tallyworks.operators.columns import with_column_evaluated_once
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.sizing import freeze
from tallyworks.workspace import materialize, pinned

# A larger record is assumed to have an unclosed quote, which would consume the rest of the file.
MAX_RECORD_BYTES = 64 * 2**20

_STRIP_TRAILING_CR_EXPR = r"IF(endswith(raw_record, '\r'), left(raw_record, length(raw_record) - 1), raw_record)"


@dataclass(frozen=True)
class CsvScan:
    """The raw records and headers of a set of CSV files.

    ``pieces`` has the columns ``file_name``, ``block``, ``place`` and ``raw_record``, and excludes blank lines.
    With ``multi_line``, partial records populate ``fragment`` instead of ``raw_record``, and ``header_lines`` holds
    each file's first line, unless any header spans multiple lines.
    """

    pieces: DataFrame
    multi_line: bool
    header_lines: DataFrame | None = None

    @classmethod
    def of(cls, spark: SparkSession, path: str, multi_line: bool) -> CsvScan:
        """Scan a single file, or a directory recursively.

        With ``multi_line``, quoted fields may contain line breaks, and all quoting must comply with RFC 4180.
        Otherwise, each line is one record, and a quote inside an unquoted field is treated as a literal.
        """
        text_df = spark.read.text(
            path, lineSep="\n" if multi_line else None, recursiveFileLookup=True
        )
        metadata_cols = (
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block",
        )
        lines = pinned(
            text_df.selectExpr(
                *metadata_cols,
                "monotonically_increasing_id() AS place",
                "value AS raw_record",
            )
        )
        if not multi_line:
            return cls(lines.filter("trim(raw_record) <> ''"), multi_line)
        quote_parity = F.expr(
            """(octet_length(raw_record) - octet_length(replace(raw_record, '"'))) % 2"""
        )
        lines = lines.withColumns(
            {"split": F.xxhash64("file_name", "block"), "odd": quote_parity}
        )
        splits_df = _summarize_splits(lines)
        first_lines_df = splits_df.filter("raw_record IS NOT NULL")
        has_single_line_headers = first_lines_df.filter("odd = 1").isEmpty()
        return cls(
            _assemble_multiline_records(lines, splits_df),
            multi_line,
            first_lines_df if has_single_line_headers else None,
        )

    @cached_property
    def records(self) -> DataFrame:
        """Complete records, with fragments merged. Finding the fragments requires a pass over the files."""
        if not self.multi_line:
            return self.pieces
        complete_df = self.pieces.filter("fragment IS NULL").drop("fragment")
        merged_df = _merge_fragments(self.pieces)
        return complete_df if merged_df is None else complete_df.union(merged_df)

    @cached_property
    def headers(self) -> DataFrame:
        """One row per non-empty file, with its ``file_name`` and its first record parsed as ``headings``."""
        headers_df = self.header_lines
        if headers_df is None:
            first_record = F.min(F.struct("place", "raw_record")).alias("first")
            headers_df = (
                self.records.filter("block = 0")
                .groupBy("file_name")
                .agg(first_record)
                .select("file_name", "first.*")
            )
        raw = F.col("raw_record")
        header_names = F.when(
            is_well_quoted(raw, not self.multi_line), parse_fields(raw)
        )
        return freeze(
            headers_df.select(
                "file_name",
                F.col("place").alias("header_place"),
                header_names.alias("headings"),
            )
        )

    def rows(self, headers_df: DataFrame) -> DataFrame:
        """Return the data rows with their parsed ``fields``, joined to ``headers_df``.

        ``headers_df`` is :attr:`headers` plus any per-file columns added by the caller. Malformed quoting yields null
        ``fields`` for a record, or null ``headings`` for a header.
        """
        return self._below(headers_df, self.records)

    def materialize_rows(
        self,
        headers_df: DataFrame,
        add_columns: Callable[[DataFrame], DataFrame],
        columns: Sequence[str],
    ) -> DataFrame:
        """Apply the row-wise ``add_columns`` transform to :meth:`rows` and materialize the selected ``columns``.

        Fragments are materialized in the same pass and merged from that result, which avoids rescanning the files.
        """

        def parse_and_materialize(records_df: DataFrame, *extra_cols: str) -> DataFrame:
            return materialize(
                add_columns(self._below(headers_df, records_df)).selectExpr(
                    *columns, *extra_cols
                )
            )

        if self.header_lines is None:
            return parse_and_materialize(self.records)
        parsed_df = parse_and_materialize(self.pieces, "fragment")
        complete_df = parsed_df.filter("fragment IS NULL").drop("fragment")
        merged_df = _merge_fragments(parsed_df)
        return (
            complete_df
            if merged_df is None
            else complete_df.union(parse_and_materialize(merged_df))
        )

    def _below(self, headers_df: DataFrame, records_df: DataFrame) -> DataFrame:
        data_df = lookup_join(records_df, headers_df, "file_name", ["place"]).filter(
            "place IS DISTINCT FROM header_place"
        )
        raw = F.col("raw_record")
        return with_column_evaluated_once(
            data_df,
            "fields",
            F.when(is_well_quoted(raw, not self.multi_line), parse_fields(raw)),
        )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Count the unbalanced lines preceding each split in its file, as ``odd_before``.

    Each file's first split also includes its first non-blank line.
    """
    lines = lines.withColumn(
        "raw_record", F.expr(f"IF(block = 0, {_STRIP_TRAILING_CR_EXPR}, '')")
    )
    lines = lines.withColumn("blank", F.expr("trim(raw_record) = ''"))
    summaries_df = lines.mapInArrow(
        _summarize_split_batches, f"{lines.schema.toDDL()}, n_odd long"
    )
    first_line = F.expr("min(IF(blank, NULL, struct(place, raw_record, odd))) AS first")
    splits_df = summaries_df.groupBy("file_name", "block", "split").agg(
        F.sum("n_odd").alias("n_odd"), first_line
    )
    prefix_sum = F.sum("n_odd").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - F.col("n_odd")
    return freeze(
        splits_df.select(
            "file_name", "split", prefix_sum.alias("odd_before"), "first.*"
        )
    )


def _summarize_split_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the first line (non-blank if possible) and the unbalanced line count for each split in a batch.

    Pre-aggregating here avoids the full sort that a Spark aggregate would need to retain one line's text.
    """
    for batch in batches:
        split_ids, quote_parity, is_blank = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("split", "odd", "blank")
        )
        split_starts = np.flatnonzero(np.r_[True, split_ids[1:] != split_ids[:-1]])
        first_indices = split_starts + [
            mask.argmin() for mask in np.split(is_blank, split_starts[1:])
        ]
        yield batch.take(first_indices).append_column(
            "n_odd", np.add.reduceat(quote_parity, split_starts, dtype=np.int64)
        )


def _assemble_multiline_records(lines: DataFrame, splits_df: DataFrame) -> DataFrame:
    # Safe to broadcast: 16 bytes per split is less than Spark's own split metadata. The join preserves line order.
    joined_df = lines.join(
        F.broadcast(splits_df.select("split", "odd_before")), "split"
    )
    records_df = joined_df.mapInArrow(
        _join_line_batches,
        "file_name string, block long, place long, raw_record string, pair long",
    )
    record_expr = f"IF(pair IS NULL, {_STRIP_TRAILING_CR_EXPR}, NULL)"
    fragment_expr = "IF(pair IS NULL, NULL, struct(*))"
    records_df = records_df.selectExpr(
        "file_name",
        "block",
        "place",
        f"{record_expr} AS raw_record",
        f"{fragment_expr} AS fragment",
    )
    return records_df.filter("trim(raw_record) IS DISTINCT FROM ''")


def _merge_fragments(records_df: DataFrame) -> DataFrame | None:
    """Merge fragments into complete records, or return None if there are no fragments."""
    grouped_fragments = materialize(
        records_df.filter("fragment IS NOT NULL").select("fragment.*")
    ).groupBy("file_name", "pair")
    sizes_df = grouped_fragments.agg(
        F.min("block").alias("after_byte"),
        F.sum(F.octet_length("raw_record")).alias("n_bytes"),
    )
    sizes_df = freeze(sizes_df)
    if sizes_df.isEmpty():
        return None
    require_empty(
        sizes_df.filter(F.col("n_bytes") > MAX_RECORD_BYTES).drop("pair"),
        "A quote is never closed",
    )
    merged_df = grouped_fragments.agg(
        F.expr("sort_array(collect_list(struct(block, place, raw_record))) AS parts")
    ).selectExpr(
        "file_name",
        "parts[0].block",
        "parts[0].place",
        r"array_join(parts.raw_record, '\n')",
    )
    return merged_df.toDF("file_name", "block", "place", "raw_record").withColumn(
        "raw_record", F.expr(_STRIP_TRAILING_CR_EXPR)
    )


def _join_line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assemble lines into records, buffering each batch's last record so the output is independent of batch size."""
    buffer = None
    current_split = None
    running_count = 0
    for batch in batches:
        split_ids, quote_parity, initial_counts = (
            batch[name].to_numpy() for name in ("split", "odd", "odd_before")
        )
        is_split_start = np.append(
            split_ids[0] != current_split, split_ids[1:] != split_ids[:-1]
        )
        prefix_sum = quote_parity.cumsum() - quote_parity
        prefix_sum -= np.maximum.accumulate(prefix_sum * is_split_start)
        prefix_sum += np.where(
            split_ids == current_split, running_count, initial_counts
        )
        current_split = split_ids[-1]
        running_count = prefix_sum[-1] + quote_parity[-1]

        lines = batch.append_column("earlier", prefix_sum).append_column(
            "opens", is_split_start | (prefix_sum % 2 == 0)
        )
        lines = (
            lines
            if buffer is None
            else pa.Table.from_batches([buffer, lines]).combine_chunks().to_batches()[0]
        )
        buffer_start = _find_record_boundaries(lines)[-2]
        buffer_start = (
            len(lines)
            if lines["raw_record"][buffer_start:].nbytes > 2 * MAX_RECORD_BYTES
            else buffer_start
        )
        if buffer_start:
            yield _pieces(lines[:buffer_start])
        buffer = lines[buffer_start:]
    if buffer:
        yield _pieces(buffer)


def _find_record_boundaries(lines: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(
        np.r_[True, lines["opens"].to_numpy(zero_copy_only=False)[1:], True]
    )


def _pieces(lines: pa.RecordBatch) -> pa.RecordBatch:
    """Concatenate each record's lines.

    Fragments get the grouping key ``pair``: the index of the pair of unbalanced lines that open and close the record.
    """
    offsets = _find_record_boundaries(lines)
    prefix_sum = lines["earlier"].to_numpy()
    quote_parity = lines["odd"].to_numpy()
    first_indices = offsets[:-1]
    last_indices = offsets[1:] - 1
    is_complete = (prefix_sum[first_indices] % 2 == 0) & (
        (prefix_sum + quote_parity)[last_indices] % 2 == 0
    )
    record_lines = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), lines["raw_record"].cast(pa.string())
    )
    record_cols = {
        "raw_record": pc.binary_join(record_lines, "\n"),
        "pair": pa.array(prefix_sum[first_indices] // 2, mask=is_complete),
    }
    return pa.record_batch(
        {
            name: lines[name].take(first_indices)
            for name in ("file_name", "block", "place")
        }
        | record_cols
    )
