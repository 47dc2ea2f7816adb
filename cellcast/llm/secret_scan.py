"""Secret scan: credentials in texts, found by one automaton for all kinds."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.llm.automaton import Rule, Scanner

# Kinds of secrets: assignments to telling names, cloud access keys, long hexadecimal strings, and
# the tokens and key headers of well-known services.
SECRET_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", 36),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 35),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]+", 20),
    Rule("private_key", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY-----"),
)
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _in_characters(text: bytes, spans: list[tuple[int, int, int]]) -> dict[int, int]:
    """The number of characters before every byte position at which a span starts or ends."""
    found, at, characters = {}, 0, 0
    for place in sorted({place for start, _, end in spans for place in (start, end)}):
        characters += len(text[at:place].decode())
        found[place], at = characters, place
    return found


def _scan(rules: Sequence[Rule]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    scanner = Scanner(rules)

    def secrets(text: bytes | None) -> list[dict]:
        spans = scanner.spans(text) if text else []
        place = _in_characters(text, spans) if spans else {}
        return [{"kind": rules[rule].kind, "start": place[start], "end": place[end]} for start, rule, end in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([secrets(text.as_py()) for text in texts], _SPANS)], ["id", "secrets"])
    return run


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = SECRET_RULES, *, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(id_column, secrets) of every document.

    ``secrets`` lists kind, start and end of what the rules find, by start and
    then in the order of the rules. Places are counted in characters from 0, the
    end exclusive. Different kinds may overlap. Null and empty texts hold none;
    repeated rows repeat their secrets.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(_scan(rules), f"id {kind}, secrets array<struct<kind:string,start:long,end:long>>")
            .withColumnRenamed("id", id_column))
