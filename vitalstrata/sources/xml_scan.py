"""Extract elements from XML documents in parallel.

Spark's XML reader is unsuitable here: it silently drops the end of a truncated file, and `from_xml` only
reads the nesting declared in its schema and does not preserve document order. Instead, tasks run a streaming
parser and return raw attributes through Arrow. Casting, hashing and merging are still done in Spark.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from vitalstrata.session import register_pickle_by_value
from vitalstrata.sources.file_listing import resolve_uri

register_pickle_by_value(__name__)

CHUNK_BYTES = 4 << 20
ROWS_PER_BATCH = 2_000

Opener = Callable[[bytes | None], pa.NativeFile]


@dataclass(frozen=True)
class ElementSearch:
    """Specifies the expected root tag, and the elements and direct children to extract."""

    root: str
    tags: frozenset[str]
    attributes: tuple[str, ...]
    child_tag: str
    child_attributes: tuple[str, ...]
    chunk_bytes: int = CHUNK_BYTES

    @property
    def element_type(self) -> pa.StructType:
        attributes_type, child_type = (
            pa.struct([(name, pa.string()) for name in names])
            for names in (self.attributes, self.child_attributes)
        )
        return pa.struct(
            {
                "tag": pa.string(),
                "position": pa.int32(),
                "attributes": attributes_type,
                "children": pa.list_(child_type),
            }
        )


def scan_texts(
    documents: DataFrame, text_column: str, search: ElementSearch
) -> DataFrame:
    """Scan the XML documents in `text_column`, passing the other columns through to every output row.

    Each match produces a row with `element`, whose position is 1-based per document and tag. Each document also
    produces one row with a null `element`. If it is not `readable`, that is its only row and retains the raw text.
    """
    return _scan(documents, text_column, search, _open_text)


def scan_files(files: DataFrame, uri_column: str, search: ElementSearch) -> DataFrame:
    """Scan XML files as in `scan_texts`. Files are streamed in chunks, so they need not fit in memory."""
    return _scan(files, uri_column, search, _open_file)


def _open_text(text: bytes | None) -> pa.NativeFile:
    return pa.BufferReader(text or b"")


def _open_file(uri: bytes) -> pa.NativeFile:
    file_system, path = resolve_uri(uri.decode())
    return file_system.open_input_file(path)


def _scan(
    documents: DataFrame, column: str, search: ElementSearch, opener: Opener
) -> DataFrame:
    passthrough_fields = [field for field in documents.schema if field.name != column]
    schema = StructType(passthrough_fields).add(
        "element", from_arrow_type(search.element_type)
    )
    schema = schema.add("readable", "boolean").add(column, "binary")
    scan_partition = partial(_scan_batches, column=column, search=search, opener=opener)
    scanned = documents.withColumn(column, col(column).cast("binary")).mapInArrow(
        scan_partition, schema
    )
    return scanned.withColumn(column, col(column).cast("string"))


def _scan_batches(
    batches: Iterator[pa.RecordBatch],
    column: str,
    search: ElementSearch,
    opener: Opener,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for index, scalar in enumerate(batch.column(column)):
            source = scalar.as_py()
            try:
                for elements in _read_validated_elements(opener(source), search):
                    rows += [(index, element, True, None) for element in elements]
                    if len(rows) >= ROWS_PER_BATCH:
                        yield _build_output_batch(batch, column, search, rows)
                        rows = []
                rows.append((index, None, True, None))
            except expat.ExpatError:
                rows.append((index, None, False, source))
        if rows:
            yield _build_output_batch(batch, column, search, rows)


def _build_output_batch(
    batch: pa.RecordBatch, column: str, search: ElementSearch, rows: list[tuple]
) -> pa.RecordBatch:
    indices, elements, readable, sources = zip(*rows, strict=True)
    return (
        batch.drop_columns([column])
        .take(pa.array(indices, pa.int32()))
        .append_column("element", pa.array(elements, search.element_type))
        .append_column("readable", pa.array(readable, pa.bool_()))
        .append_column(column, pa.array(sources, pa.binary()))
    )


def _read_validated_elements(
    document: pa.NativeFile, search: ElementSearch
) -> Iterator[list[tuple]]:
    """Yield matching elements, or raise before yielding any. Multi-chunk documents are fully validated first."""
    with document:
        if document.size() > search.chunk_bytes:
            validator = expat.ParserCreate("utf-8")
            while chunk := document.read(search.chunk_bytes):
                validator.Parse(chunk)
            validator.Parse(b"", True)
            document.seek(0)
        yield from _iter_element_chunks(document, search)


def _iter_element_chunks(
    document: pa.NativeFile, search: ElementSearch
) -> Iterator[list[tuple]]:
    parser = expat.ParserCreate("utf-8")
    tags, child_tag = search.tags, search.child_tag
    element_stack = []
    completed_elements = []
    tag_counts = Counter()

    def handle_root_start(tag: str, _attributes: dict) -> None:
        if tag != search.root:
            raise expat.ExpatError(f"the root element is {tag}")
        element_stack.append(None)
        parser.StartElementHandler = handle_start

    def handle_start(tag: str, attributes: dict) -> None:
        if tag in tags:
            tag_counts[tag] += 1
            element_stack.append((tag, tag_counts[tag], attributes, []))
            return
        if tag == child_tag and element_stack[-1]:
            element_stack[-1][-1].append(attributes)
        element_stack.append(None)

    def handle_end(_tag: str) -> None:
        if element := element_stack.pop():
            completed_elements.append(element)

    parser.StartElementHandler, parser.EndElementHandler = handle_root_start, handle_end
    at_eof = False
    while not at_eof:
        chunk = document.read(search.chunk_bytes)
        at_eof = not chunk or document.tell() >= document.size()
        parser.Parse(chunk, at_eof)
        yield completed_elements.copy()
        completed_elements.clear()
