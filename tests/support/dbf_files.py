"""Builders for synthetic DBF files, and a simple, unoptimised reference reader."""

import struct
from decimal import Decimal


def make_dbf_bytes(
    fields, records, deleted=(), declared=None, end_mark=True, padding=b""
):
    """Build a DBF file from ``fields`` as (name, type, width) and ``records`` as dicts of text."""
    descriptors = b"".join(
        struct.pack(
            "<11sc4xBB14x", name.encode("latin-1"), field_type.encode(), width, 0
        )
        for name, field_type, width in fields
    )
    header_length = 32 + len(descriptors) + 1 + len(padding)
    record_length = 1 + sum(width for _, _, width in fields)
    record_count = len(records) if declared is None else declared
    parts = [struct.pack("<B3xIHH20x", 3, record_count, header_length, record_length)]
    parts += [descriptors, b"\r", padding]
    for position, record in enumerate(records):
        parts.append(b"*" if position in deleted else b" ")
        for name, field_type, width in fields:
            text = "" if record.get(name) is None else str(record[name])
            padded = text.rjust(width) if field_type == "N" else text.ljust(width)
            parts.append(padded[:width].encode("latin-1"))
    return b"".join(parts) + (b"\x1a" if end_mark else b"")


def make_accident_file(accidents, columns, **options):
    """Build a DBF file with numeric fields from accident dicts with lower-case keys."""
    records = [
        {name.upper(): value for name, value in accident.items()}
        for accident in accidents
    ]
    return make_dbf_bytes(
        [(name.upper(), "N", 6) for name in columns], records, **options
    )


def read_fields(content):
    """Return the fields as (name, type, width, decimals), or None if the file is unreadable."""
    header_length = int.from_bytes(content[8:10], "little")
    if len(content) < max(32, header_length):
        return None
    fields = []
    for offset in range(32, header_length, 32):
        if content[offset] == 0x0D:
            length_matches = int.from_bytes(content[10:12], "little") == 1 + sum(
                f[2] for f in fields
            )
            return (
                fields
                if length_matches and len({f[0] for f in fields}) == len(fields)
                else None
            )
        descriptor = content[offset : offset + 32].ljust(32, b"\0")
        name = descriptor[:11].rstrip(b"\0").decode("latin-1")
        fields.append((name, chr(descriptor[11]), descriptor[16], descriptor[17]))
    return None


def read_all_records(content):
    """Return every complete record as (is_live, raw text by field name)."""
    fields = read_fields(content)
    if fields is None:
        return []
    offset = int.from_bytes(content[8:10], "little")
    record_length = 1 + sum(f[2] for f in fields)
    records = []
    while len(records) < int.from_bytes(
        content[4:8], "little"
    ) and offset + record_length <= len(content):
        is_live = content[offset] == ord(" ")
        raw_values = {}
        offset += 1
        for name, _, width, _ in fields:
            raw_values[name] = content[offset : offset + width].decode("latin-1")
            offset += width
        records.append((is_live, raw_values))
    return records


def parse_code(text):
    """Parse text as a 32-bit integer code, truncating decimals; return None if it is invalid."""
    if text is None:
        return None
    trimmed = text.strip(" ")
    parts = trimmed[trimmed[:1] in ("+", "-") :].split(".")
    if len(parts) > 2 or not all(part.isascii() and part.isdigit() for part in parts):
        return None
    number = int(Decimal(trimmed))
    return number if -(2**31) <= number < 2**31 else None
