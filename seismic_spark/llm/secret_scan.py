"""Finding and masking secrets in texts with Spark SQL functions alone.

Most texts hold no secret, so a trigram index picks the few that may. From each rule's
regular expression follows a Boolean query over trigrams that every match must
contain (any of some words, each with all its trigrams). The postings of those trigrams are
intersected per document, and only the documents left are searched with the
expression itself. Rules without a mandatory trigram, such as long hexadecimal
numbers, search every text.

Spans are counted in code points, end exclusive. Null texts count as empty, repeated
rows each get their own result, and rows with a null or repeated id are searched if any row of
that id may hold a secret.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost first and without overlaps, whose ``group`` has ``min_chars`` or more."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)

MASK = "<secret>"
_MAX_WORDS = 64
_BLOCK = 256


def _words(items) -> set[str] | None:
    """All lower-case strings that a part of an expression matches, or None if they are many."""
    found = {""}
    for kind, value in items:
        if kind is op.LITERAL:
            these = {chr(value).lower()}
        elif kind is op.IN and len(value) <= 8 and all(k is op.LITERAL for k, _ in value):
            these = {chr(v).lower() for _, v in value}
        elif kind is op.SUBPATTERN:
            these = _words(value[3])
        elif kind is op.BRANCH:
            options = [_words(branch) for branch in value[1]]
            these = None if None in options else set().union(*options)
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            these = _words(value[2])
            these = these and these | {""}
        else:
            these = None
        if these is None or len(found) * len(these) > _MAX_WORDS:
            return None
        found = {a + b for a, b in product(found, these)}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What the lower-case text of every match contains: of each list, all trigrams of at least one set."""
    runs, run = [], {""}
    for item in _parser.parse(pattern):
        these = _words([item])
        if these is None or len(run) * len(these) > _MAX_WORDS:
            runs.append(run)
            run = these or {""}
        else:
            run = {a + b for a, b in product(run, these)}
    runs.append(run)
    clauses = []
    for run in runs:
        if min(map(len, run)) >= 3:
            sets = {frozenset(w[i : i + 3] for i in range(len(w) - 2)) for w in run}
            clauses.append(sorted((s for s in sets if not any(t < s for t in sets)), key=sorted))
    return clauses


def trigram_postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index of the given trigrams: ``trigram`` and ``doc_id`` of each text that contains it."""
    low = documents.select("doc_id", F.lower("text").alias("low"))
    present = F.array_compact(F.array(*(F.when(F.contains("low", F.lit(t)), t) for t in trigrams)))
    return low.select(F.explode(present).alias("trigram"), "doc_id")


def candidates(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``may``, the kinds of the indexed rules whose trigram queries the document satisfies."""
    queries = {rule.kind: clauses for rule in rules if (clauses := trigram_query(rule.pattern))}
    trigrams = sorted({t for clauses in queries.values() for sets in clauses for s in sets for t in s})

    def satisfied(clauses: list[list[frozenset[str]]]) -> Column:
        has_all = lambda s: reduce(Column.__and__, (F.array_contains("_has", t) for t in sorted(s)))
        return reduce(Column.__and__, (reduce(Column.__or__, map(has_all, sets)) for sets in clauses))

    kinds = F.array_compact(F.array(*(F.when(satisfied(clauses), kind) for kind, clauses in queries.items())))
    per_document = trigram_postings(documents, trigrams).groupBy("doc_id").agg(F.collect_set("trigram").alias("_has"))
    return per_document.select("doc_id", kinds.alias("may")).filter(F.size("may") > 0)


_SPANS = "array<struct<start: int, order: int, end: int, kind: string>>"
_NO_SPANS = f"cast(array() as {_SPANS})"


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Array of (start, order, end, kind) of the rule's matches.

    Running sums over the matches and the texts between them give the places. An array that grows is copied each
    time, so spans are gathered in blocks, which are then moved to their places and joined.
    """
    pattern = F.lit(rule.pattern)
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    checked = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else hits
    between = F.split(text, rule.pattern, -1)
    parts = F.transform(
        F.arrays_zip(between.alias("before"), hits.alias("hit"), checked.alias("checked")),
        lambda x: F.struct(
            F.length(x["before"]).alias("before"), F.length(x["hit"]).alias("hit"), (F.length(x["checked"]) >= rule.min_chars).alias("long")
        ),
    )

    def span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["before"]
        end = start + F.coalesce(part["hit"], F.lit(0))  # none after the last match
        longer = F.when(part["long"], F.array_append(state["spans"], span(start, end))).otherwise(state["spans"])
        return F.struct(end.alias("at"), longer.alias("spans"))

    def place(state: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: span(state["at"] + s["start"], state["at"] + s["end"]))
        return F.struct((state["at"] + block["at"]).alias("at"), F.array_append(state["blocks"], moved).alias("blocks"))

    nothing = F.expr(f"named_struct('at', 0, 'spans', {_NO_SPANS})").cast(f"struct<at: int, spans: {_SPANS}>")
    nowhere = F.expr(f"named_struct('at', 0, 'blocks', cast(array() as array<{_SPANS}>))").cast(f"struct<at: int, blocks: array<{_SPANS}>>")

    def in_blocks(all_parts: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(all_parts), F.lit(_BLOCK))
        blocks = F.transform(firsts, lambda first: F.aggregate(F.slice(all_parts, first, F.lit(_BLOCK)), nothing, add))
        return F.flatten(F.aggregate(blocks, nowhere, place, lambda state: state["blocks"]))

    # As the variable of a function, the array of parts is worked out once and not again for each block.
    return F.transform(F.array(parts), in_blocks)[0]


def with_secret_spans(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secret_spans``, an array of (start, order, end, kind) in order, to rows with ``doc_id`` and ``text``."""
    kept = documents.drop("secret_spans")
    longer = "_" * max(map(len, kept.columns))  # than any name the rows have
    may, candidate = f"may{longer}", f"candidate{longer}"
    found = candidates(kept, rules).select(F.col("doc_id").alias(candidate), F.col("may").alias(may))
    rows = kept.join(found, F.col("doc_id").eqNullSafe(F.col(candidate)), "left")
    text = F.coalesce("text", F.lit(""))
    parts = []
    for order, rule in enumerate(rules):
        searched = F.array_contains(may, rule.kind) if trigram_query(rule.pattern) else text.rlike(rule.pattern)
        parts.append(F.when(searched, _spans(text, rule, order)).otherwise(F.expr(_NO_SPANS)))
    return rows.withColumn("secret_spans", F.array_sort(F.concat(*parts))).drop(may, candidate)


def masked(text: str = "text", spans: str = "secret_spans", mask: str = MASK) -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mask``.

    Finding a place in a text means counting from its start, so the text is cut up for blocks of spans first.
    """
    whole = F.col(text)
    strings = "cast(array() as array<string>)"
    nothing = F.expr(f"named_struct('at', 0, 'done', {strings})").cast("struct<at: int, done: array<string>>")

    def add_block(state: Column, block: Column) -> Column:
        reach = F.greatest(state["at"], F.array_max(F.transform(block, lambda s: s["end"])))
        stretch = F.substring(whole, state["at"] + 1, reach - state["at"])
        first = F.struct(state["at"].alias("at"), F.expr(strings).alias("done")).cast("struct<at: int, done: array<string>>")

        def add(inner: Column, span: Column, part: Column) -> Column:
            before = F.concat(F.substring(part, inner["at"] - state["at"] + 1, span["start"] - inner["at"]), F.lit(mask))
            done = F.when(span["start"] >= inner["at"], F.array_append(inner["done"], before)).otherwise(inner["done"])
            return F.struct(F.greatest(inner["at"], span["end"]).alias("at"), done.alias("done"))

        replaced = F.transform(
            F.array(stretch), lambda part: F.aggregate(block, first, lambda a, s: add(a, s, part), lambda a: F.array_join(a["done"], ""))
        )[0]
        return F.struct(reach.alias("at"), F.array_append(state["done"], replaced).alias("done"))

    blocks = F.transform(F.sequence(F.lit(1), F.size(spans), F.lit(_BLOCK)), lambda first: F.slice(spans, first, F.lit(_BLOCK)))
    rest = lambda a: F.array_join(F.array_append(a["done"], F.substring(whole, a["at"] + 1, F.length(whole))), "")
    return F.when(F.size(spans) > 0, F.aggregate(blocks, nothing, add_block, rest)).otherwise(whole)


def span_list(spans: str = "secret_spans", kinds: int | None = None) -> Column:
    """The spans, or those of the first ``kinds`` rules, as ``kind:start:end`` joined by commas."""
    chosen = F.col(spans) if kinds is None else F.filter(spans, lambda s: s["order"] < kinds)
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
