"""Bulk ingest of uploaded ``.xlsx`` workbooks into string tables.

A workbook is a zip of XML parts and cannot be split, so the unit of
parallelism is the file: a ``mapInArrow`` function unzips each one with the
standard library, reads the first sheet (first row as header) a block of rows
at a time and streams its cells out as Arrow columns.

The result keeps every cell as text, keyed by the snake_case column name its
header maps to, next to the file path and the 1-based data-row ordinal; the
typing step then casts each sheet kind to its declared schema.
"""

from __future__ import annotations

import io
import re
import sys
import unicodedata
import zipfile
from urllib.parse import quote
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from taxrecon.schemas import HEADER_MAP, TABLES
from taxrecon.session import file_tasks

# The parsing functions run in executor Python workers, which need not have this
# package installed: ship this module's code with each task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

SHEET_ROWS = StructType.fromJson({"type": "struct", "fields": [
    {"name": "source_file", "type": "string", "nullable": True, "metadata": {}},
    {"name": "source_row", "type": "long", "nullable": True, "metadata": {}},
    {"name": "cells", "type": {"type": "map", "keyType": "string", "valueType": "string",
                               "valueContainsNull": True}, "nullable": True, "metadata": {}},
]})

_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
_ROW_NUMBER = re.compile(rb'<row (?:[^>]* )?r="([0-9]+)"')


def column_name(header: str) -> str:
    """The column a sheet header maps to: the known map, else its snake_case form."""
    if header.strip() in HEADER_MAP:
        return HEADER_MAP[header.strip()]
    plain = unicodedata.normalize("NFKD", header).encode("ascii", "ignore").decode()
    return re.sub(r"[^0-9a-zA-Z]+", "_", plain).strip("_").lower()


def _unescape(text: str) -> str:
    """Decode the _xHHHH_ escapes spreadsheet files use for characters XML cannot carry."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN_NS}t"))


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find(f"{MAIN_NS}sheets/{MAIN_NS}sheet")
    rel_id = first.get(f"{REL_NS}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL_NS}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return [_unescape(_text(si)) for si in root.iter(f"{MAIN_NS}si")]


def _cell_value(cell, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{MAIN_NS}is")
        return None if node is None else _unescape(_text(node))
    v = cell.find(f"{MAIN_NS}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "true" if v.text == "1" else "false"
    return _unescape(v.text) if kind == "str" else v.text


_SHEET_DATA = re.compile(rb"<(\w+:)?sheetData[\s>/]")
_NAMESPACES = re.compile(rb"\sxmlns(?::\w+)?=\"[^\"]*\"")
_CHUNK_BYTES = 4 << 20


def _row_blocks(sheet):
    """Whole rows of a sheet stream, a block at a time: the tags' prefix, the rows and one document of them.

    The stream is cut after complete row end tags, so memory stays bounded; the
    document has the worksheet's namespace declarations.
    """
    head = b""
    while True:
        piece = sheet.read(_CHUNK_BYTES)
        head += piece
        found = _SHEET_DATA.search(head)
        if found or not piece:
            break
    if not found:
        return
    prefix = found.group(1) or b""
    declarations = b"".join(_NAMESPACES.findall(head[:found.start()]))
    end_tag = b"</" + prefix + b"row>"
    opening = b"<" + prefix + b"block" + declarations + b">"
    closing = b"</" + prefix + b"block>"
    tag_end = head.index(b">", found.start())
    if head[tag_end - 1:tag_end] == b"/":
        return
    buffer = head[tag_end + 1:]
    while True:
        cut = buffer.rfind(end_tag)
        if cut >= 0:
            block, buffer = buffer[:cut + len(end_tag)], buffer[cut + len(end_tag):]
            yield prefix, block, opening + block + closing
        piece = sheet.read(_CHUNK_BYTES)
        if not piece:
            break
        buffer += piece
    tail = buffer.split(b"</" + prefix + b"sheetData>")[0]
    if tail.strip():
        yield prefix, tail, opening + tail + closing


def _spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts that stand between those places of UTF-8 bytes."""
    filled = starts < ends
    edges = np.zeros(len(data), np.int8)
    edges[starts[filled]], edges[ends[filled]] = 1, -1
    kept = data[np.cumsum(edges, dtype=np.int8).view(bool)]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    texts = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(kept))
    texts.validate(full=True)
    return texts


def _changed(texts: pa.Array, chosen: pa.Array, change) -> pa.Array:
    return pc.replace_with_mask(texts, chosen, change(texts.filter(chosen)))


def _without_entities(texts: pa.Array) -> pa.Array:
    for entity, character in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
        texts = pc.replace_substring(texts, entity, character)
    return texts


def _plain_cells(block: bytes, shared: pa.Array):
    """Row numbers, column positions and texts of a block's cells; None if any cell isn't plain.

    Plain is what most programs write: ``<c r="B2" s="1" t="str"><v>text</v></c>``, style
    and type (n, str or s) optional, or ``<is><t>text</t></is>`` for an inline string.  All
    tags of the block are compared at once, by up to eight bytes from a place on.
    """
    if b"\r" in block or b"&" in block and b"&#" in block:
        return None
    data = np.frombuffer(block + bytes(64), np.uint8)
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def stands(text: bytes, found: np.ndarray) -> np.ndarray:
        return found & np.uint64(256 ** len(text) - 1) == np.uint64(int.from_bytes(text, "little"))

    brackets = np.flatnonzero(data & 0xFD == ord("<"))  # that is < or >, which have to take turns
    opens, closes = brackets[::2], brackets[1::2]
    if len(opens) != len(closes) or (data[opens] != ord("<")).any() or (data[closes] != ord(">")).any():
        return None
    tags = eight[opens]
    is_row, cell = stands(b"<row ", tags), np.flatnonzero(stands(b'<c r="', tags))
    row_texts = _ROW_NUMBER.findall(b"".join(block[start:end + 1] for start, end in zip(opens[is_row], closes[is_row])))
    if not len(cell) or len(row_texts) != is_row.sum() or not is_row[:cell[0]].any():
        return None
    opens, closes = (np.append(places, [len(block)] * 4) for places in (opens, closes))

    # where the value stands, and that nothing else is in the cell or between cells
    start, end = opens[cell], closes[cell]
    content = eight[end + 1]
    inline = stands(b"<is><t", content)
    value = cell + 1 + inline
    first, last = closes[value] + 1, opens[value + 1]
    opening, closing = first - end - 1, eight[last]
    whole = np.where(inline, ((opening == len("<is><t>")) | (opening == len('<is><t xml:space="preserve">'))) & stands(b"</t></is", closing) & stands(b"is></c>", eight[last + 6]),
                     stands(b"<v>", content) & (opening == len("<v>")) & (first < last) & stands(b"</v></c>", closing))
    if not whole.all() or 4 * len(cell) + 2 * inline.sum() + is_row.sum() + stands(b"</row>", tags).sum() != len(tags):
        return None

    # the cell's column, then its type
    row = np.cumsum(is_row)[cell] - 1
    reference = eight[start + len('<c r="')]
    position, letters, more = np.zeros(len(cell), np.int64), np.zeros(len(cell), np.int64), np.ones(len(cell), bool)
    for shift in (0, 8, 16):
        character = (reference >> np.uint64(shift) & np.uint64(255)).astype(np.int64)
        more = more & (character >= ord("A")) & (character <= ord("Z"))
        position, letters = np.where(more, position * 26 + character - 64, position), letters + more
    quote = start + len('<c r="') + letters + np.array([len(text) for text in row_texts])[row]
    kind = eight[end - 8]
    by_number = stands(b' t="s"', kind >> np.uint64(16))
    typed = np.where(inline, len(' t="inlineStr"'), np.where(stands(b' t="str"', kind), 8, np.where(by_number | stands(b' t="n"', kind >> np.uint64(16)), 6, 0)))
    style = end - quote - 1 - typed
    plain = (letters > 0) & (data[quote] == ord('"')) & (~inline | stands(b'lineStr"', kind)) & ((style == 0) | (style > 5) & (style < 12) & stands(b' s="', eight[quote + 1]))
    if not plain.all():
        return None

    text = _spans(data, first, last)
    if b"&" in block:
        text = _changed(text, pc.match_substring(text, "&"), _without_entities)
    if b"_" in block and b"_x" in block:
        text = _changed(text, pc.match_substring_regex(text, _ESCAPED.pattern), lambda found: pa.array(map(_unescape, found.to_pylist()), pa.string()))
    if by_number.any():
        text = _changed(text, pa.array(by_number), lambda found: shared.take(found.cast(pa.int64())))
    return np.array(row_texts).astype(np.int64)[row], position - 1, text


def _parsed_cells(document: bytes, shared: list[str]):
    """The same of any cells, by the XML parser; rows without a value are left out."""
    numbers, positions, texts = [], [], []
    for row in ElementTree.fromstring(document):
        if not row.tag.endswith("row"):
            continue
        values: dict[int, str | None] = {}
        for position, cell in enumerate(row):
            ref = _CELL_REF.match(cell.get("r", ""))
            values[_column_index(ref.group(1)) if ref else position] = _cell_value(cell, shared)
        if any(v is not None for v in values.values()):
            numbers += [int(row.get("r"))] * len(values)
            positions += values.keys()
            texts += values.values()
    return np.array(numbers, np.int64), np.array(positions, np.int64), pa.array(texts, pa.string())


def sheet_parts(content, name=None):
    """The first sheet of one workbook: its columns' names by position, then its cells a block of rows at a time.

    ``content`` is the workbook's bytes or an open file.  A block is three arrays with an
    entry for each cell: data-row ordinal, position and text.  The first row is the
    header; rows without any cell value carry no data and are skipped; a data row's
    ordinal is its sheet row number minus the header's.  Columns are named by
    ``column_name``; with another function ``name`` the repeats of a header are told
    apart by their number.
    """
    with zipfile.ZipFile(io.BytesIO(content) if isinstance(content, bytes) else content) as book:
        shared = _shared_strings(book)
        shared_texts = pa.array(shared, pa.string())
        header: dict[int, str] | None = None
        with book.open(_first_sheet_path(book)) as sheet:
            for prefix, block, document in _row_blocks(sheet):
                plain = None if prefix else _plain_cells(block, shared_texts)
                numbers, positions, texts = plain or _parsed_cells(document, shared)
                if header is None and len(numbers):
                    header_row = numbers[0]
                    first = int(np.argmax(numbers != header_row)) or len(numbers)
                    header = {int(i): (name or column_name)(v) for i, v in zip(positions[:first], texts[:first].to_pylist()) if v}
                    if name:
                        header = _told_apart(header)
                    yield header
                    numbers, positions, texts = numbers[first:], positions[first:], texts[first:]
                if len(numbers):
                    yield numbers - header_row, positions, texts


def row_maps(numbers, positions, texts, header: dict[int, str]) -> pa.Array:
    """The cells of each row as a map by name: those under ``header``, the last of equal names."""
    names = list(dict.fromkeys(header.values()))
    starts = np.flatnonzero(np.diff(numbers, prepend=-1))
    name_at = np.full(max(positions.max(), max(header, default=0)) + 1, -1)
    for index, text in header.items():
        name_at[index] = names.index(text)
    keys = name_at[positions]
    kept = keys >= 0
    if len(names) < len(header):
        at = np.cumsum(np.diff(numbers, prepend=-1) != 0) * (len(names) + 1) + keys
        last = len(at) - 1 - np.unique(at[::-1], return_index=True)[1]
        kept &= np.isin(np.arange(len(at)), last)
    ends = np.append(np.concatenate([[0], np.cumsum(kept)])[starts], kept.sum())
    if not kept.all():
        keys, texts = keys[kept], texts.filter(pa.array(kept))
    return pa.MapArray.from_arrays(pa.array(ends, pa.int32()), pa.array(names, pa.string()).take(pa.array(keys)), texts)


def _told_apart(header: dict[int, str]) -> dict[int, str]:
    """Headers by position, the second of equal ones as ``header (2)`` and so on."""
    seen: dict[str, int] = {}
    out = {}
    for index, text in sorted(header.items()):
        seen[text] = seen.get(text, 0) + 1
        out[index] = text if seen[text] == 1 else f"{text} ({seen[text]})"
    return out


def _sheet_batches(content, source_file: str, **more):
    """Rows of one workbook as Arrow batches; ``more`` are text columns with one value each."""
    parts = sheet_parts(content)
    header = next(parts, None)
    for numbers, positions, texts in parts:
        ordinals = pa.array(numbers[np.diff(numbers, prepend=-1) != 0])
        cells = row_maps(numbers, positions, texts, header)
        file, *rest = [pa.repeat(pa.scalar(value, pa.string()), len(ordinals)) for value in (source_file, *more.values())]
        yield pa.RecordBatch.from_arrays([file, ordinals, cells, *rest], names=["source_file", "source_row", "cells", *more])


def _parse_files(batches):
    """mapInArrow body: binaryFile rows in, one output row per data row out."""
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            yield from _sheet_batches(content, path)


def open_file(path: str):
    """A file by its path or URI, as an open seekable stream."""
    if "://" not in path or path.startswith("file:"):
        return open(re.sub("^file:/+", "/", path), "rb")
    store, inner = fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return store.open_input_file(inner)


def _open_and_parse(batches):
    """mapInArrow body: (path, source_file, declared_kind) in, the rows of those workbooks out."""
    for batch in batches:
        for listed in batch.to_pylist():
            with open_file(listed["path"]) as file:
                yield from _sheet_batches(file, listed["source_file"], declared_kind=listed["declared_kind"])


XLSX_GLOB = "*.[xX][lL][sS][xX]"


def workbook_files(spark: SparkSession, paths: list[str] | str,
                   max_bytes: int | None = None) -> DataFrame:
    """(path, content) of the ``.xlsx`` files under ``paths``.

    The size cap is a filter on ``length``, which the binary-file source applies
    before opening a file, so oversized files are never read.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", XLSX_GLOB)
             .option("recursiveFileLookup", "true").load(paths))
    if max_bytes is not None:
        files = files.filter(F.col("length") <= max_bytes)
    return files.select("path", "content")


def parse_workbooks(files: DataFrame, relative_to: str | None = None,
                    spread: int | None = None) -> DataFrame:
    """String rows of the first sheet of every (path, content) workbook.

    Small files are packed several to a scan task; ``spread`` re-deals them
    over that many tasks by path so parsing uses every core.
    """
    if spread:
        files = files.repartition(spread, "path")
    rows = files.mapInArrow(_parse_files, SHEET_ROWS)
    if relative_to:
        rows = rows.withColumn("source_file", _relative(F.col("source_file"), relative_to))
    return rows


def read_workbooks(spark: SparkSession, paths: list[str] | str, relative_to: str | None = None) -> DataFrame:
    """String rows of the first sheet of every workbook in ``paths`` (files or folders).

    ``source_file`` is the file path, made relative to ``relative_to`` when given.
    """
    return parse_workbooks(workbook_files(spark, paths), relative_to,
                           spread=spark.sparkContext.defaultParallelism)


def typed_value(value: Column, dtype) -> Column:
    """Cast sheet text to a declared type.

    Date columns take serial day numbers (days since 1899-12-30, as spreadsheets
    store dates) or ISO text, with or without a time part.
    """
    if isinstance(dtype, StringType):
        return value
    if isinstance(dtype, DateType):
        serial = value.rlike(r"^[0-9]+(\.0+)?\z")
        return F.when(serial, F.date_add(F.lit("1899-12-30").cast("date"),
                                         value.try_cast("double").cast("int"))
                      ).otherwise(F.try_to_date(F.substring(value, 1, 10), "yyyy-MM-dd"))
    if isinstance(dtype, TimestampType):
        return F.try_to_timestamp(value)
    if isinstance(dtype, LongType):
        # Spreadsheets store every number as a double: 12 may arrive as 12.0.
        whole = F.regexp_replace(value, r"^(-?[0-9]+)\.0+\z", "$1")
        return F.coalesce(value.try_cast(dtype), whole.try_cast(dtype))
    return value.try_cast(dtype)


def typed_sheet(rows: DataFrame, table: str) -> DataFrame:
    """One sheet kind's rows with its declared schema (a missing column is null)."""
    schema = TABLES[table]
    cols = []
    for field in schema.fields:
        if field.name in ("source_file", "source_row"):
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(typed_value(F.col("cells")[field.name], field.dataType).alias(field.name))
    return rows.select(*cols)


def _relative(path_col: Column, root: str) -> Column:
    prefix = re.sub("^file:/+", "/", root.rstrip("/")) + "/"
    return F.regexp_replace(path_col, "^(file:)?" + re.escape(prefix), "")


def ingest_uploads(spark: SparkSession, upload_root: str, uploads: DataFrame) -> DataFrame:
    """Read every listed ``.xlsx`` workbook under ``upload_root``, whatever its size.

    The manifest's size limit is advice to whoever uploads; a larger workbook is
    read all the same.  The manifest supplies each file's declared sheet kind.  Tasks
    receive the paths of the chosen files and open them themselves, so neither file
    contents nor their rows are shuffled.
    """
    from taxrecon.sources import manifest
    accepted = (manifest.screen(uploads).filter(F.coalesce("reason", F.lit("size")) == "size")
                .select(F.col("path").alias("source_file")))
    kinds = uploads.select(F.col("path").alias("source_file"), "declared_kind")
    stored = (spark.read.format("binaryFile").option("pathGlobFilter", XLSX_GLOB).option("recursiveFileLookup", "true")
              .load(upload_root).select("path", _relative(F.col("path"), upload_root).alias("source_file")))
    chosen = stored.join(accepted, "source_file", "left_semi").join(kinds, "source_file", "left")
    return (chosen.select("path", "source_file", "declared_kind").repartition(file_tasks(spark), "path")
            .mapInArrow(_open_and_parse, StructType([*SHEET_ROWS, StructField("declared_kind", StringType())])))
