"""Find credentials in texts through a trigram index.

Each rule's regular expression gives a Boolean query over three-letter strings that every
match must contain. A task indexes its own block of texts by the trigrams that the rules
ask for, intersects and unites the posting lists as each query says, and runs the regular
expression only over the texts that are left. A rule without mandatory trigrams is run
over every text. Nothing is shuffled, so a hot source or a lost executor costs no more
than its own blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op, _parser as parser

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

MAX_STRINGS = 64
"""Longest list of alternative literal strings that a query keeps apart."""


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its expression, and how long a group must be for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0
    ignore_case: bool = False

    def compile(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


ASSIGNMENT = SecretRule(
    "assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2, min_chars=12, ignore_case=True)
ACCESS_KEY = SecretRule("access", r"AKIA[A-Z0-9]+", min_chars=18)
HEX_KEY = SecretRule("hex", r"[0-9a-f]{16,}")
RULES = (
    ASSIGNMENT, ACCESS_KEY, HEX_KEY,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

Query = tuple | str | None
"""A trigram, ("and" | "or", queries), or None where any text may match."""


def _join(kind: str, parts: list[Query]) -> Query:
    if kind == "or" and None in parts:
        return None
    parts = list(dict.fromkeys(p for p in parts if p is not None))
    return None if not parts else parts[0] if len(parts) == 1 else (kind, *parts)


def _contains(strings: set[str]) -> Query:
    """The query for texts that hold one of the strings."""
    return _join("or", [_join("and", [s[i:i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)])


def _read(items) -> tuple[set[str] | None, Query]:
    """The exact strings that a parsed expression matches if they are few, else a query."""
    run, found = {""}, []
    for code, arg in items:
        exact, query = _read_one(code, arg)
        if exact is not None and len(run) * len(exact) <= MAX_STRINGS:
            run = {a + b for a in run for b in exact}
            continue
        found += [_contains(run), query]
        run = exact or {""}
    if not found:
        return run, None
    return None, _join("and", [*found, _contains(run)])


def _read_one(code, arg) -> tuple[set[str] | None, Query]:
    if code is op.LITERAL:
        return {chr(arg).lower()}, None
    if code is op.AT:
        return {""}, None
    if code is op.IN:
        if all(c is op.LITERAL for c, _ in arg):
            return {chr(a).lower() for _, a in arg}, None
    if code is op.SUBPATTERN:
        return _read(arg[3])
    if code is op.BRANCH:
        parts = [_read(x) for x in arg[1]]
        if all(exact is not None for exact, _ in parts):
            return set().union(*(exact for exact, _ in parts)), None
        return None, _join("or", [_contains(e) if e is not None else q for e, q in parts])
    if code is op.MAX_REPEAT:
        least, most, inner = arg
        exact, query = _read(inner)
        if exact is not None and (least, most) == (0, 1):
            return exact | {""}, None
        if least:
            return None, _contains(exact) if exact is not None else query
    return None, None


def trigram_query(rule: SecretRule) -> Query:
    """The trigrams, in lower case, that any match of the rule must contain."""
    exact, query = _read(parser.parse(rule.pattern))
    return _contains(exact) if exact is not None else query


def _trigrams(query: Query) -> set[str]:
    if isinstance(query, str):
        return {query}
    return set().union(*map(_trigrams, query[1:])) if query else set()


def _candidates(query: Query, postings: dict[str, set[int]]) -> set[int]:
    """Intersect and unite posting lists as the query says."""
    if isinstance(query, str):
        return postings[query]
    lists = [_candidates(q, postings) for q in query[1:]]
    return set.intersection(*sorted(lists, key=len)) if query[0] == "and" else set.union(*lists)


def _spans(rule: SecretRule, regex: re.Pattern, text: str) -> list[tuple[int, int]]:
    return [m.span() for m in regex.finditer(text) if m.end(rule.group) - m.start(rule.group) >= rule.min_chars]


FOUND = "doc_id long, findings array<struct<kind:string,start:int,end:int>>"


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Every match of every rule in each text: doc_id, findings(kind, start, end).

    Positions count characters and the end is exclusive. Findings are ordered by start,
    then by the order of the rules. Matches of one rule do not overlap; those of different
    rules may. NULL and empty texts have no findings; repeated rows each get their own
    result. Columns other than doc_id and text are ignored.
    """
    queries = [trigram_query(r) for r in rules]
    wanted = sorted(set().union(*map(_trigrams, queries)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        regexes = [r.compile() for r in rules]
        schema = pa.schema([("doc_id", pa.int64()), ("findings", pa.list_(pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))])
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                texts = [t or "" for t in part["text"].to_pylist()]
                folded = [t.lower() for t in texts]
                postings = {g: {i for i, t in enumerate(folded) if g in t} for g in wanted}
                found: list[list] = [[] for _ in texts]
                for k, (rule, regex, query) in enumerate(zip(rules, regexes, queries, strict=True)):
                    for i in range(len(texts)) if query is None else _candidates(query, postings):
                        found[i] += [(start, k, end) for start, end in _spans(rule, regex, texts[i])]
                rows = [[{"kind": rules[k].kind, "start": s, "end": e} for s, k, e in sorted(f)] for f in found]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), pa.array(rows, schema.field("findings").type)], schema=schema)

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(scan, FOUND)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document, counts of the three base kinds and all spans as `kind:start:end` text."""
    def spans(found):
        return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")

    base = [ASSIGNMENT.kind, ACCESS_KEY.kind, HEX_KEY.kind]
    found = F.col("findings")

    def count(kind):
        return F.size(F.filter(found, lambda f: f.kind == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(docs).select(
        "doc_id", *map(count, base),
        F.sha2(spans(F.filter(found, lambda f: f.kind.isin(base))), 256).alias("base_sha256"),
        spans(found).alias("spans"))
