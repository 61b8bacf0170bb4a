"""Records of CSV files, read by many tasks even where quoted text holds line breaks.

Spark cuts large files into blocks of whole lines, and only the text before a
block tells whether it begins inside quotes. So a first pass finds how each block
ends, both for a start inside quotes and outside. From that follows how every
block begins, and a second pass puts lines together to records. A record that
reaches into further blocks is joined from one piece of each.
"""

from __future__ import annotations

import csv
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_QUOTED = rb'"[^"]*+(?:""[^"]*+)*+'
# Whole fields, then a quoted one without its end. A quote inside an unquoted field is text.
_OPEN = re.compile(rb'(?:(?:%b"[^,]*+|[^",][^,]*+)?+,)*+%b' % (_QUOTED, _QUOTED))

SPLITS_CONF = "spark.sql.files.minPartitionNum"

# File, its blocks that hold quotes in order (start and length), and for each the start of the
# block where the record began that is open at its end.
OpenEnds = dict[str, tuple[list[tuple[int, int]], list[int | None]]]


@contextmanager
def steady_blocks(spark: SparkSession) -> Iterator[None]:
    """Within this, files are cut into the same blocks each time, even while executors come and go."""
    before = spark.conf.get(SPLITS_CONF, None)
    spark.conf.set(SPLITS_CONF, before or spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SPLITS_CONF)
        else:
            spark.conf.set(SPLITS_CONF, before)


def _ends_open(line: bytes, is_open: bool) -> bool:
    """Whether a line ends inside quotes, if it begins there (``is_open``) or with a new record."""
    if b'"' not in line:
        return is_open
    return _OPEN.fullmatch(b'"' + line if is_open else line) is not None


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[str, int, int, bytes]]:
    # None of these is ever null. By way of NumPy they become Python values far faster than with to_pylist.
    columns = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("file", "block", "length", "line"))
    return zip(*(values.tolist() for values in columns))


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block, whether it ends inside quotes after either start, and whether quotes open at its start end."""
    found: dict[tuple[str, int, int], tuple[bool, bool, bool]] = {}
    for batch in batches:
        for *block, line in _rows(batch):
            outside, inside, closes = found.get(tuple(block), (False, True, False))
            inside = _ends_open(line, inside)
            found[tuple(block)] = _ends_open(line, outside), inside, closes or not inside
    rows = [(*block, *ends) for block, ends in found.items()]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.bool_()]
    columns = [pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [[]] * 6, kinds)]
    yield pa.RecordBatch.from_arrays(columns, ["file", "block", "length", "outside", "inside", "closes"])


def _open_ends(lines: DataFrame) -> OpenEnds:
    """How the blocks of each file end; one row for each block comes here."""
    ends = lines.where(F.contains("line", F.lit(b'"'))).mapInArrow(
        _block_ends, "file string, block long, length long, outside boolean, inside boolean, closes boolean"
    )
    found: OpenEnds = {}
    for file, block, length, outside, inside, closes in sorted(ends.collect()):
        blocks, began = found.setdefault(file, ([], []))
        before = began[-1] if began else None
        if before is None:
            now = block if outside else None
        else:
            now = (block if closes else before) if inside else None
        blocks.append((block, length))
        began.append(now)
    return found


def _pieces(batches: Iterator[pa.RecordBatch], open_ends: OpenEnds) -> Iterator[tuple[str, int | None, int, bytes]]:
    """File, first block (None for a whole record), block and text of all records and pieces of records."""
    at, began, held, known = (None, None), None, [], False
    for batch in batches:
        for file, block, length, line in _rows(batch):
            if (file, block) != at:
                if held:
                    yield at[0], began, at[1], b"\n".join(held)
                blocks, begins = open_ends.get(file, ([], []))
                before = bisect_left(blocks, (block, 0))
                known = (block, length) in blocks[before : before + 1]
                at, began, held = (file, block), begins[before - 1] if before else None, []
            if not known and b'"' in line:
                raise RuntimeError(f"{file} is cut into other blocks than before: read it within steady_blocks")
            if _ends_open(line, began is not None):
                began = block if began is None else began
                held.append(line)
                continue
            held.append(line.removesuffix(b"\r"))
            yield file, None if began in (None, block) else began, block, b"\n".join(held)
            began, held = None, []
    if held:
        yield at[0], began, at[1], b"\n".join(held)


def _check_header(file: str, record: str, names: Sequence[str]) -> None:
    found = next(csv.reader([record]))
    if [n.lower() for n in found] != [n.lower() for n in names]:
        raise ValueError(f"the header of {file} is {found}, expected {list(names)}")


def csv_records(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """(``record``) of all CSV files at ``path``, without their headers, which must be ``names``.

    Fields are divided by commas, and quotes in quoted text are doubled. Lines end
    with a line feed, which a carriage return may precede; empty ones are left out.
    Where executors come and go, call this and use the result within one
    :func:`steady_blocks`; should a file be cut in two ways, the job fails.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_block_length").alias("length"),
        F.col("value").cast("binary").alias("line"),
    )
    open_ends = _open_ends(lines)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
            return pa.RecordBatch.from_arrays(columns, ["file", "began", "block", "record"])

        rows, headed = [], None
        for file, began, block, text in _pieces(batches, open_ends):
            record = text.decode("utf-8", "replace")
            if began is None and not record:
                continue
            if block == 0 and file != headed:
                _check_header(file, record, names)
                headed = file
                continue
            rows.append((None if began is None else file, began, block, record))
            if len(rows) == 10_000:
                yield packed(rows)
                rows = []
        if rows:
            yield packed(rows)

    found = lines.mapInArrow(records, "file string, began long, block long, record string")
    whole = found.where("began is null").select("record")
    if not any(start is not None for _, began in open_ends.values() for start in began):
        return whole
    pieces = F.array_sort(F.collect_list(F.struct("block", "record")))
    joined = found.where("began is not null").groupBy("file", "began").agg(pieces.alias("pieces"))
    return whole.unionByName(joined.select(F.array_join("pieces.record", "\n").alias("record")))
