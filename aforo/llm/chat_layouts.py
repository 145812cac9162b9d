"""Extract chat turns from JSON records, detecting each record's layout by schema fingerprint.

The fingerprint is a hash of a record's nested field paths, such as ``messages[].role``. It maps to
a layout, which declares the paths of the roles and texts. New layouts need no new parsing code.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aforo.llm.batches import add_columns, text_of

_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))


@dataclass(frozen=True)
class FixedRoleRule:
    """Extracts one turn with a fixed ``role`` if the record has any of the ``texts`` paths."""

    role: str
    texts: tuple[str, ...]

    def paths(self) -> list[str]:
        return list(self.texts)

    def turns(self, record: object) -> Iterator[tuple[str, str]]:
        if any(_values(record, path) for path in self.texts):
            yield self.role, _extract_text(record, self.texts)


@dataclass(frozen=True)
class SpeakerRoleRule:
    """Extracts one turn, reading its role from the ``speaker`` path and resolving ``aliases``."""

    speaker: str
    texts: tuple[str, ...]
    aliases: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        return [self.speaker, *self.texts]

    def turns(self, record: object) -> Iterator[tuple[str, str]]:
        role = _extract_text(record, [self.speaker])
        yield self.aliases.get(role, role), _extract_text(record, self.texts)


@dataclass(frozen=True)
class ForEachRule:
    """Extracts turns by applying ``rules`` to each element of the list at the ``items`` path."""

    items: str
    rules: tuple["Rule", ...]

    def paths(self) -> list[str]:
        return [f"{self.items}.{path}" for rule in self.rules for path in rule.paths()]

    def turns(self, record: object) -> Iterator[tuple[str, str]]:
        for item in _values(record, self.items):
            for rule in self.rules:
                yield from rule.turns(item)


Rule = FixedRoleRule | SpeakerRoleRule | ForEachRule


@dataclass(frozen=True)
class Layout:
    """A record format defined by its ``required`` paths. Other paths in ``rules`` are optional."""

    name: str
    required: tuple[str, ...]
    rules: tuple[Rule, ...]

    def variants(self) -> Iterator[frozenset[str]]:
        optional = {path for rule in self.rules for path in rule.paths()} - set(
            self.required
        )
        for count in range(len(optional) + 1):
            for subset in combinations(sorted(optional), count):
                yield frozenset((*self.required, *subset))


_SYSTEM_RULE = FixedRoleRule("system", ("system",))
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

LAYOUTS = (
    Layout("turn", ("role",), (SpeakerRoleRule("role", ("text", "content")),)),
    Layout(
        "messages",
        ("messages[].role",),
        (
            _SYSTEM_RULE,
            ForEachRule(
                "messages[]", (SpeakerRoleRule("role", ("content", "content[].text")),)
            ),
        ),
    ),
    Layout(
        "speakers",
        ("conversations[].from",),
        (
            _SYSTEM_RULE,
            ForEachRule(
                "conversations[]", (SpeakerRoleRule("from", ("value",), _ROLE_ALIASES),)
            ),
        ),
    ),
    Layout(
        "parts",
        ("contents[].role",),
        (
            ForEachRule(
                "contents[]",
                (SpeakerRoleRule("role", ("parts[].text",), _ROLE_ALIASES),),
            ),
        ),
    ),
    Layout(
        "exchanges",
        ("history[].user",),
        (
            _SYSTEM_RULE,
            ForEachRule(
                "history[]",
                (
                    FixedRoleRule("user", ("user",)),
                    FixedRoleRule("assistant", ("assistant",)),
                ),
            ),
        ),
    ),
    Layout(
        "prompt",
        ("prompt",),
        (
            _SYSTEM_RULE,
            FixedRoleRule("user", ("prompt",)),
            FixedRoleRule("assistant", ("completion", "response")),
        ),
    ),
    Layout(
        "instruction",
        ("instruction",),
        (
            _SYSTEM_RULE,
            FixedRoleRule("user", ("instruction", "input", "context")),
            FixedRoleRule("assistant", ("output", "response")),
        ),
    ),
    Layout(
        "question",
        ("question",),
        (
            _SYSTEM_RULE,
            FixedRoleRule("user", ("context", "question")),
            FixedRoleRule("assistant", ("answer",)),
        ),
    ),
)


@lru_cache(maxsize=4096)
def schema_fingerprint(paths: frozenset[str]) -> str:
    return hashlib.blake2b(
        json.dumps(sorted(paths)).encode(), digest_size=8
    ).hexdigest()


class LayoutRegistry:
    """Indexes layouts by the fingerprints of their variants, ignoring paths that no layout uses."""

    def __init__(self, layouts: Iterable[Layout]):
        self._layouts: dict[str, Layout] = {}
        self._known: set[str] = set()
        for layout in layouts:
            for paths in layout.variants():
                self._known |= paths
                registered = self._layouts.setdefault(schema_fingerprint(paths), layout)
                if registered is not layout:
                    raise ValueError(
                        f"{registered.name} and {layout.name} both claim {sorted(paths)}"
                    )

    def read(
        self, record: str
    ) -> tuple[str | None, str | None, list[tuple[str, str]] | None]:
        """Parse a JSON record and return its full schema fingerprint, layout name and turns."""
        try:
            parsed = json.loads(record, parse_int=str, parse_float=str)
            leaves = list(_iter_leaf_fields(parsed))
        except (ValueError, RecursionError):
            return None, None, None
        paths = frozenset(path for path, _ in leaves)
        non_null_paths = frozenset(path for path, value in leaves if value is not None)
        for candidate in (non_null_paths, paths):
            if layout := self._layouts.get(schema_fingerprint(candidate & self._known)):
                turns = [turn for rule in layout.rules for turn in rule.turns(parsed)]
                return schema_fingerprint(paths), layout.name, turns
        return schema_fingerprint(paths), None, None


def detect_layouts(
    records_df: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    record_col: str = "record",
) -> DataFrame:
    """Parse the JSON in ``record_col`` and add ``schema_id``, ``layout`` and canonical ``turns``.

    ``schema_id`` is the fingerprint of all field paths, so grouping by it profiles the input
    schemas. A record that matches no layout, or mixes two, gets a null layout and turns; null or
    malformed JSON also gets a null ``schema_id``. Null fields are considered only if no layout
    matches without them. Null roles and texts become empty strings, multiple texts in a turn are
    joined with a blank line, and lone surrogates become ``?``. All rows are preserved, and existing
    columns with these names are replaced.
    """
    registry = LayoutRegistry(layouts)

    def parse_records(texts: pa.Array) -> list[pa.Array]:
        schema_ids, names, turns = zip(*map(registry.read, texts.to_pylist()))
        return [
            pa.array(schema_ids, "string"),
            pa.array(names, "string"),
            pa.array(turns, _TURNS_TYPE),
        ]

    added_ddl = "schema_id string, layout string, turns array<struct<role: string, text: string>>"
    return add_columns(records_df, text_of(record_col), added_ddl, parse_records)


def extract_canonical_turns(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return one row per turn with ``conv_id``, ``turn``, ``step``, ``role`` and ``text``.

    ``records_df`` must have a ``conv_id`` and a JSON ``record`` column. If a conversation spans
    several records, an integer ``turn`` column orders them; ``step`` is a turn's position within its
    record. Null records are skipped. Any other record that ``detect_layouts`` cannot parse fails
    the job, to avoid silently dropping turns from a conversation.
    """
    turn = F.col("turn") if "turn" in records_df.columns else F.lit(0)
    non_null_df = records_df.select("conv_id", turn.alias("turn"), "record").filter(
        "record IS NOT NULL"
    )
    error_message = F.format_string(
        "Conversation %s has a record in no known layout (schema %s)",
        "conv_id",
        "schema_id",
    )
    turns = F.coalesce("turns", F.raise_error(error_message))
    return (
        detect_layouts(non_null_df, layouts)
        .select("conv_id", "turn", F.posexplode(turns).alias("step", "said"))
        .select("conv_id", "turn", "step", "said.*")
    )


def _iter_leaf_fields(value: object, path: str = "") -> Iterator[tuple[str, object]]:
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _iter_leaf_fields(child, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for element in value:
            yield from _iter_leaf_fields(element, f"{path}[]")
    else:
        yield path, value


def _values(record: object, path: str) -> list:
    """Return the non-null values at ``path``."""
    matches = [record]
    for segment in path.split("."):
        matches = [
            value.get(segment.removesuffix("[]"))
            for value in matches
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            matches = [
                element
                for value in matches
                if isinstance(value, list)
                for element in value
            ]
    return [value for value in matches if value is not None]


def _extract_text(record: object, paths: Iterable[str]) -> str:
    values = (value for path in paths for value in _values(record, path))
    texts = (
        json.dumps(value) if isinstance(value, bool) else value for value in values
    )
    joined = "\n\n".join(text for text in texts if isinstance(text, str) and text)
    return joined.encode(errors="replace").decode()
