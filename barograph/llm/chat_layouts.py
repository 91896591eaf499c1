"""Normalise JSON chat records into turns, selecting each record's layout by schema fingerprint."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import blake2b
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.llm.tasks import (
    Columns,
    ddl_to_arrow_schema,
    split_batches_by_size,
    map_batches,
)

TURN_SCHEMA = "conv_id long, turn long, step int, role string, text string, layout string, fingerprint string"


@dataclass(frozen=True)
class TurnMapping:
    """Maps each value at the path ``each`` (by default, the record itself) to one turn.

    Paths are dot-separated field names, with ``[]`` for every element of a list. The values at the
    ``text`` paths are joined by blank lines. The role is ``role``, or the value at ``role_at``.
    An ``optional`` turn is skipped if it has no text.
    """

    text: tuple[str, ...]
    role: str = ""
    role_at: str = ""
    each: str = ""
    optional: bool = False

    def is_found_in(self, paths: frozenset[str]) -> bool:
        """Return whether a record with these paths provides a role and text for this mapping."""
        prefix = f"{self.each}." if self.each else ""
        has_role = not self.role_at or prefix + self.role_at in paths
        return has_role and any(prefix + path in paths for path in self.text)

    def read(self, record: Any) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn."""
        for turn in _extract_values(record, self.each):
            text = _extract_text(turn, self.text)
            if text or not self.optional:
                yield (
                    _extract_text(turn, [self.role_at]) if self.role_at else self.role
                ), text


@dataclass(frozen=True)
class Layout:
    """A declarative mapping from one record format to turns, including its role aliases."""

    name: str
    turns: tuple[TurnMapping, ...]
    roles: Mapping[str, str] = field(default_factory=dict)


_SYSTEM_TURN_MAPPING = TurnMapping(
    ("system", "system_prompt"), role="system", optional=True
)
_CONTENT_PATHS = ("content", "content.[].text")

# The first layout that matches a record is used.
LAYOUTS = (
    Layout(
        "messages",
        (
            _SYSTEM_TURN_MAPPING,
            TurnMapping(_CONTENT_PATHS, role_at="role", each="messages.[]"),
        ),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM_TURN_MAPPING,
            TurnMapping(("value",), role_at="from", each="conversations.[]"),
        ),
        roles={"human": "user", "gpt": "assistant", "bot": "assistant"},
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN_MAPPING,
            TurnMapping(("instruction", "input", "context"), role="user"),
            TurnMapping(("output", "response"), role="assistant"),
        ),
    ),
    Layout(
        "prompt",
        (
            _SYSTEM_TURN_MAPPING,
            TurnMapping(("prompt", "question"), role="user"),
            TurnMapping(("completion", "response", "answer"), role="assistant"),
        ),
    ),
    Layout("turn", (TurnMapping(("text", *_CONTENT_PATHS), role_at="role"),)),
)


def normalise_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn`` and a JSON ``record`` into one row per turn.

    A record's ``fingerprint`` is a hash of its nested field paths, and selects the ``layout`` used
    to parse it. Its turns inherit its ``conv_id`` and ``turn`` and are numbered by ``step``. A
    missing ``role`` or ``text`` becomes an empty string. A record that is null, is invalid JSON or
    matches no layout produces one row with a null layout and role, and the raw record as its text.
    """
    column_names = ddl_to_arrow_schema(TURN_SCHEMA).names

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches_by_size(batches):
            parser = _RecordParser(layouts)
            rows = [
                (row["conv_id"], row["turn"], step, *turn)
                for row in batch.to_pylist()
                for step, turn in enumerate(parser.read(row["text"]))
            ]
            yield {
                name: [row[i] for row in rows] for i, name in enumerate(column_names)
            }

    key_cols = F.col("conv_id").cast("long"), F.col("turn").cast("long")
    return map_batches(
        records.select(*key_cols, F.col("record").alias("text")),
        parse_batches,
        TURN_SCHEMA,
    )


def field_paths(value: Any, prefix: str = "") -> Iterator[str]:
    """Yield the path of every leaf of a parsed JSON value."""
    if isinstance(value, dict) and value:
        for name, child in value.items():
            yield from field_paths(child, f"{prefix}{name}.")
    elif isinstance(value, list) and value:
        for child in value:
            yield from field_paths(child, f"{prefix}[].")
    else:
        yield prefix[:-1]


def schema_fingerprint(paths: frozenset[str]) -> str:
    """Hash a set of field paths, independently of values, field order and list lengths."""
    return blake2b(json.dumps(sorted(paths)).encode(), digest_size=8).hexdigest()


class _RecordParser:
    """Parses JSON records, caching the matching layout for each schema fingerprint."""

    def __init__(self, layouts: Sequence[Layout]) -> None:
        self._layouts = layouts
        self._selected: dict[str, Layout | None] = {}

    def read(self, raw_json: str | None) -> list[tuple]:
        """Return the role, text, layout and fingerprint of each turn."""
        try:
            record = json.loads(raw_json or "", parse_int=str, parse_float=str)
            paths = frozenset(field_paths(record))
        except (ValueError, RecursionError):
            return [(None, raw_json, None, None)]
        if (fingerprint := schema_fingerprint(paths)) not in self._selected:
            self._selected[fingerprint] = next(
                (layout for layout in self._layouts if _matches_layout(layout, paths)),
                None,
            )
        if (layout := self._selected[fingerprint]) is None:
            return [(None, raw_json, None, fingerprint)]
        turns = (turn for mapping in layout.turns for turn in mapping.read(record))
        return [
            (layout.roles.get(role, role), text, layout.name, fingerprint)
            for role, text in turns
        ]


def _matches_layout(layout: Layout, paths: frozenset[str]) -> bool:
    return all(
        mapping.optional or mapping.is_found_in(paths) for mapping in layout.turns
    )


def _extract_values(record: Any, path: str) -> list:
    values = [record]
    for name in filter(None, path.split(".")):
        if name == "[]":
            values = [
                child for value in values if isinstance(value, list) for child in value
            ]
        else:
            values = [value.get(name) for value in values if isinstance(value, dict)]
    return values


def _extract_text(record: Any, paths: Sequence[str]) -> str:
    parts = (value for path in paths for value in _extract_values(record, path))
    text = "\n\n".join(part for part in parts if part and isinstance(part, str))
    # JSON can contain unpaired surrogates, which UTF-8 cannot encode.
    return text.encode(errors="replace").decode()
