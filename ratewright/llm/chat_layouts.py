"""Normalization of chat records with different schemas into a list of ``(role, text)`` turns.

A record's layout is detected from the fingerprint of its nested field paths. Layouts declare where
the turns are, so supporting a new one only requires a new entry, not new parsing logic. Everything
here is a column expression, so records are converted without a shuffle.
"""

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_repeat,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    forall,
    isnotnull,
    least,
    lit,
    map_entries,
    md5,
    regexp_replace,
    struct,
    transform,
    when,
)

from ratewright.llm import json_values
from ratewright.llm.frames import let, unpack_row_struct, row_struct

TURNS_TYPE = "array<struct<role string, text string>>"

_NODES_TYPE = "array<struct<path string, value string>>"


@dataclass(frozen=True)
class TurnSpec:
    """A single turn, built by joining the non-empty fields at ``paths`` with blank lines.

    Fields at ``optional`` paths are appended if present. If all fields are absent, the turn is
    omitted.
    """

    role: str
    paths: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    def turns(self, record: Column) -> Column:
        """Return an array containing this turn, or an empty array if it is omitted."""

        def to_turn_array(fields: Column) -> Column:
            turn = make_turn(
                lit(self.role), array_join(array_remove(fields, ""), "\n\n")
            )
            return array_repeat(turn, least(F.size(fields), lit(1)))

        fields = array(
            *(_extract_text(record, path) for path in self.paths + self.optional)
        )
        return let(F.filter(fields, isnotnull), to_turn_array)


@dataclass(frozen=True)
class MessageListSpec:
    """One turn per element of the array at ``path``. ``roles`` maps aliases to canonical roles."""

    path: str
    role_field: str
    text_field: str
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        """The text path, required in at least one element."""
        return (f"{self.path}[].{self.text_field}",)

    @property
    def optional(self) -> tuple[str, ...]:
        """The role path, which may be missing from every element."""
        return (f"{self.path}[].{self.role_field}",)

    def turns(self, record: Column) -> Column:
        """Return the turns in array order."""

        def to_turn(message: Column) -> Column:
            raw_role = role = _extract_text(message, self.role_field)
            for alias, canonical in self.roles.items():
                role = when(raw_role == alias, canonical).otherwise(role)
            return make_turn(role, _extract_text(message, self.text_field))

        messages = json_values.elements(json_values.get_path(record, self.path))
        return transform(transform(messages, json_values.fields), to_turn)


@dataclass(frozen=True)
class ChatLayout:
    """A named chat record schema, with its parts in conversation order."""

    name: str
    parts: tuple[TurnSpec | MessageListSpec, ...]

    def path_sets(self) -> list[frozenset[str]]:
        """Return every set of field paths that a record with this layout can have."""
        required = frozenset(chain.from_iterable(part.paths for part in self.parts))
        optional = list(chain.from_iterable(part.optional for part in self.parts))
        subsets = (combinations(optional, size) for size in range(len(optional) + 1))
        return [required.union(subset) for subset in chain.from_iterable(subsets)]

    def turns(self, record: Column) -> Column:
        """Extract the canonical turns from a record."""
        return concat(*(part.turns(record) for part in self.parts))


def _prompt_response_layout(
    name: str, prompt_path: str, response_path: str, *context_paths: str
) -> ChatLayout:
    return ChatLayout(
        name,
        (
            _SYSTEM_TURN,
            TurnSpec("user", (prompt_path,), context_paths),
            TurnSpec("assistant", (response_path,)),
        ),
    )


_SYSTEM_TURN = TurnSpec("system", optional=("system",))

# Field and role names from widely used public chat and instruction datasets.
_ROLE_ALIASES = {"human": "user", "gpt": "assistant", "bot": "assistant"}
LAYOUTS = (
    ChatLayout(
        "messages", (_SYSTEM_TURN, MessageListSpec("messages", "role", "content"))
    ),
    ChatLayout(
        "conversations",
        (
            _SYSTEM_TURN,
            MessageListSpec("conversations", "from", "value", _ROLE_ALIASES),
        ),
    ),
    ChatLayout(
        "dialog",
        (MessageListSpec("dialog.turns", "speaker.name", "utterance", _ROLE_ALIASES),),
    ),
    _prompt_response_layout("instruction", "instruction", "output", "input"),
    _prompt_response_layout(
        "instruction_response", "instruction", "response", "context"
    ),
    _prompt_response_layout("completion", "prompt", "completion"),
    _prompt_response_layout("prompt_response", "prompt", "response"),
    _prompt_response_layout("question", "question", "answer", "context"),
)


def parse_chat_records(
    records: DataFrame,
    record_col: str = "record",
    layouts: Sequence[ChatLayout] = LAYOUTS,
) -> DataFrame:
    """Add ``field_paths``, ``schema_fingerprint``, ``layout`` and ``turns`` to JSON records.

    The fingerprint only covers paths used by some layout, so extra metadata fields are ignored.
    Null fields are treated as absent, and a missing message role or text becomes an empty string.
    Records that are null, are invalid JSON or match no layout are kept, with null layout and turns.
    Group those rows by ``field_paths`` to see which layout to add. For duplicate JSON keys, the
    first occurrence is used. These rules apply regardless of record size.

    Rows are converted independently and are not deduplicated. Empty input gives empty output.
    Existing columns are preserved, unless an output column of the same name overwrites them.
    """
    fingerprints = _fingerprints_by_layout(layouts)
    known_paths = sorted(
        {path for layout in layouts for paths in layout.path_sets() for path in paths}
    )
    max_depth = max(path.count(".") + path.count("[]") + 1 for path in known_paths)

    parsed = records.select(
        row_struct(), json_values.parse_object(record_col).alias("parsed")
    )
    with_paths = parsed.withColumn("field_paths", field_paths(col("parsed"), max_depth))
    matched_paths = array_join(array_intersect(lit(known_paths), "field_paths"), "\n")
    fingerprinted = with_paths.withColumn("schema_fingerprint", md5(matched_paths))

    layout_name = lit(None).cast("string")
    turns = lit(None).cast(TURNS_TYPE)
    for layout in layouts:
        is_match = col("schema_fingerprint").isin(fingerprints[layout.name])
        layout_name = when(is_match, layout.name).otherwise(layout_name)
        turns = when(is_match, layout.turns(col("parsed"))).otherwise(turns)
    schema_cols = {
        column: col(column) for column in ("field_paths", "schema_fingerprint")
    }
    return unpack_row_struct(
        fingerprinted, schema_cols | {"layout": layout_name, "turns": turns}
    )


def field_paths(record: Column, max_depth: int) -> Column:
    """Return the sorted, distinct paths of a record's non-null values, such as ``messages[].role``.

    Each field name and each ``[]`` counts as one level toward ``max_depth``. Dots and opening
    brackets in field names are backslash-escaped so that they cannot be mistaken for nesting.
    """
    empty_nodes = array().cast(_NODES_TYPE)

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def expand_object(path: Column, fields: Column) -> Column:
        def entry_to_node(entry: Column) -> Column:
            escaped_name = regexp_replace(
                json_values.text(entry["key"]), r"[.\[]", r"\\$0"
            )
            return make_node(concat_ws(".", path, escaped_name), entry["value"])

        return transform(map_entries(fields), entry_to_node)

    def get_children(parent: Column) -> Column:
        def element_to_node(value: Column) -> Column:
            return make_node(concat(parent["path"], lit("[]")), value)

        object_children = expand_object(
            parent["path"], json_values.fields(parent["value"])
        )
        array_children = transform(
            json_values.elements(parent["value"]), element_to_node
        )
        return coalesce(object_children, array_children, empty_nodes)

    def append_next_level(levels: Column, _: Column) -> Column:
        return concat(
            levels, array(flatten(transform(element_at(levels, -1), get_children)))
        )

    top_level = array(coalesce(expand_object(lit(None), record), empty_nodes)).cast(
        f"array<{_NODES_TYPE}>"
    )
    nodes = flatten(
        aggregate(array_repeat(lit(0), max_depth - 1), top_level, append_next_level)
    )
    non_null_nodes = F.filter(nodes, lambda node: isnotnull(node["value"]))
    return array_sort(array_distinct(non_null_nodes["path"]))


def make_turn(role: Column, text: Column) -> Column:
    """Build a canonical turn struct, replacing a null role or text with an empty string."""
    role, text = (coalesce(value, lit("")) for value in (role, text))
    return struct(role.alias("role"), text.alias("text"))


def _extract_text(fields: Column, path: str) -> Column:
    """Extract a field as text, concatenating content parts of the form ``[{"text": ...}, ...]``."""

    def concat_parts(parts: Column) -> Column:
        texts = transform(
            parts,
            lambda part: let(json_values.get_path(part, "text"), json_values.text),
        )
        return when(forall(parts, isnotnull), array_join(texts, ""))

    def to_text(value: Column) -> Column:
        parts = transform(json_values.elements(value), json_values.fields)
        return coalesce(let(parts, concat_parts), json_values.text(value))

    return let(json_values.get_path(fields, path), to_text)


def _fingerprints_by_layout(layouts: Iterable[ChatLayout]) -> dict[str, list[str]]:
    """Map each layout name to its schema fingerprints. Raise if two layouts share a fingerprint."""
    layout_by_digest: dict[str, str] = {}
    digests_by_layout: dict[str, list[str]] = {}
    for layout in layouts:
        for paths in layout.path_sets():
            digest = hashlib.md5("\n".join(sorted(paths)).encode()).hexdigest()
            if layout_by_digest.setdefault(digest, layout.name) != layout.name:
                raise ValueError(
                    f"{layout_by_digest[digest]} and {layout.name} both read {sorted(paths)}"
                )
            digests_by_layout.setdefault(layout.name, []).append(digest)
    return digests_by_layout
