"""Read pivot caches from an `.xlsx` workbook (ECMA-376), which is a zip archive of XML parts."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree.ElementTree import fromstringlist
from xml.parsers import expat

from tidysheets.sources.caches import Cache, Cells, OtherCellPolicy

CACHE_FOLDER = "xl/pivotCache"
DEFINITION_PATTERN = re.compile(rf"{CACHE_FOLDER}/pivotCacheDefinition([0-9]+)\.xml")

# Cell type tags: numbers and strings are plain; booleans, dates and errors are subject to `OtherCellPolicy`.
PLAIN_KINDS, OTHER_KINDS = frozenset("ns"), frozenset("bde")

PIECE_BYTES = 2**17


def read_xlsx_caches(
    content: bytes, other_cells: OtherCellPolicy = OtherCellPolicy.REFUSED
) -> Iterator[Cache]:
    """Yield each pivot cache in numeric order, raising when a corrupt part is reached.

    Parts are decompressed and parsed in chunks, so only a cache's shared items stay in memory while its records stream.
    Other parts, such as worksheets and images, only have their checksums verified.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        reader = _ArchiveReader(archive)
        for _, name in sorted(
            (int(match[1]), name)
            for name in reader.names
            if (match := DEFINITION_PATTERN.fullmatch(name))
        ):
            yield _read_cache(reader, name, other_cells)
        reader.check_unread()


class _ArchiveReader:
    """Chunked reader for zip archive members. Reading a member to the end verifies its checksum."""

    def __init__(self, archive: zipfile.ZipFile):
        self.archive = archive
        self.names = frozenset(archive.namelist())
        self.unread = set(self.names)

    def pieces(self, name: str) -> Iterator[bytes]:
        if name not in self.names:
            raise ValueError(f"{name} is missing")
        self.unread.discard(name)
        with self.archive.open(name) as member:
            while chunk := member.read(PIECE_BYTES):
                yield chunk

    def check_unread(self) -> None:
        for name in sorted(self.unread):
            for _ in self.pieces(name):
                pass


def _read_cache(
    reader: _ArchiveReader, definition: str, other_cells: OtherCellPolicy
) -> Cache:
    headers, shared_items, open_tags = [], [], []

    def handle_start_element(tag: str, attributes: dict[str, str]) -> None:
        # Namespaces vary between producers, so match elements by local name.
        local_name = tag.rpartition(" ")[2]
        if local_name == "cacheField":
            headers.append(attributes["name"])
            shared_items.append([])
        elif open_tags[-1:] == ["sharedItems"] and "cacheField" in open_tags:
            shared_items[-1].append(_parse_value(local_name, attributes, other_cells))
        open_tags.append(local_name)

    parser = expat.ParserCreate(namespace_separator=" ")
    parser.StartElementHandler, parser.EndElementHandler = (
        handle_start_element,
        lambda tag: open_tags.pop(),
    )
    for chunk in reader.pieces(definition):
        parser.Parse(chunk, False)
    parser.Parse(b"", True)
    return Cache(
        headers,
        _read_records(
            reader.pieces(_resolve_records_part(reader, definition)),
            shared_items,
            other_cells,
        ),
    )


def _read_records(
    xml_chunks: Iterator[bytes], shared_items: list[Cells], other_cells: OtherCellPolicy
) -> Iterator[Cells]:
    """Yield records from parser events without building an element tree, since they make up most of a workbook."""
    records, open_tags, record = [], [], None

    def handle_start_element(tag: str, attributes: dict[str, str]) -> None:
        nonlocal record
        depth, local_name = len(open_tags), (
            tag if len(tag) == 1 else tag.rpartition(":")[2]
        )
        open_tags.append(tag)
        if depth == 2 and record is not None:
            record.append(
                attributes["v"]
                if local_name == "n"
                else _parse_value(
                    local_name, attributes, other_cells, shared_items[len(record)]
                )
            )
        elif depth == 1:
            record = [] if local_name == "r" else None
            if record is not None:
                records.append(record)

    def validate_records(parsed_records: list[Cells]) -> list[Cells]:
        if any(len(cells) != len(shared_items) for cells in parsed_records):
            raise ValueError("a record does not have one cell per field")
        return parsed_records

    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = (
        handle_start_element,
        open_tags.remove,
    )
    for chunk in xml_chunks:
        parser.Parse(chunk, False)
        # Keep the last record buffered because it may continue in the next chunk.
        yield from validate_records(records[:-1])
        del records[:-1]
    parser.Parse(b"", True)
    yield from validate_records(records)


def _resolve_records_part(reader: _ArchiveReader, definition: str) -> str:
    rels_chunks = reader.pieces(
        f"{CACHE_FOLDER}/_rels/{posixpath.basename(definition)}.rels"
    )
    relationships = fromstringlist(rels_chunks).findall(".//{*}Relationship")
    if not relationships:
        raise ValueError(f"{definition} links to no records")
    records_rel = max(
        relationships, key=lambda rel: rel.get("Type", "").endswith("pivotCacheRecords")
    )
    target = records_rel.attrib["Target"]
    resolved_path = posixpath.normpath(
        posixpath.join("/", CACHE_FOLDER, target)
    ).lstrip("/")
    return resolved_path if resolved_path in reader.names else target


def _parse_value(
    cell_type: str,
    attributes: dict[str, str],
    other_cells: OtherCellPolicy,
    shared_items: Sequence = (),
) -> str | None:
    if cell_type == "x":
        index = int(attributes["v"])
        if not 0 <= index < len(shared_items):
            raise ValueError(f"shared item {index} does not exist")
        return shared_items[index]
    if cell_type in PLAIN_KINDS or (
        cell_type in OTHER_KINDS and other_cells is OtherCellPolicy.TEXT
    ):
        return attributes["v"]
    if cell_type == "m" or (
        cell_type in OTHER_KINDS and other_cells is OtherCellPolicy.EMPTY
    ):
        return None
    raise ValueError(f"unknown kind of cell: {cell_type}")
