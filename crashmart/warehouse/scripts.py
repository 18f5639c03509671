"""Run user-supplied SQL scripts that reference warehouse tables by name."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from crashmart.warehouse.catalog import register_warehouse
from crashmart.warehouse.store import Warehouse

_TOKEN_PATTERN = re.compile(
    r"""(?P<ignored> \s+ | --[^\n]* ) | (?P<comment> /\* )
      | \b[rR] (?: '[^']*' | "[^"]*" ) | '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*` | .""",
    re.VERBOSE | re.DOTALL,
)
_COMMENT_DELIMITER_PATTERN = re.compile(r"/\*|\*/")


def _find_comment_end(script: str, start: int) -> int:
    """Return the offset just past the block comment at ``start``, allowing for nested comments."""
    depth = 0
    for delimiter in _COMMENT_DELIMITER_PATTERN.finditer(script, start):
        depth += 1 if delimiter[0] == "/*" else -1
        if not depth:
            return delimiter.end()
    raise ValueError("a comment in the script never ends")


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons outside comments and quotes, skipping empty statements."""
    statements = []
    start = 0
    position = 0
    has_code = False
    while token := _TOKEN_PATTERN.match(script, position):
        position = (
            _find_comment_end(script, position) if token["comment"] else token.end()
        )
        if token[0] == ";":
            statements += [script[start : token.start()].strip()] * has_code
            start, has_code = position, False
        elif token.lastgroup is None:
            has_code = True
    return statements + [script[start:].strip()] * has_code


def run_script(warehouse: Warehouse, script: str) -> Iterator[DataFrame]:
    """Yield each statement's result, running the statement only when its result is requested.

    Does not depend on a previous session. Like the reports, it rejects a partially written
    warehouse.
    """
    warehouse.require_readable()
    register_warehouse(warehouse)
    for statement in split_statements(script):
        yield warehouse.spark.sql(statement)
