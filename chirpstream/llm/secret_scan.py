"""Find and mask secrets in texts with the help of a trigram index.

A rule is a regular expression.  From each expression a Boolean query over three-letter strings is
derived that every match must satisfy ("tok" and "oke" and "ken", or "sec" and ...).  Postings of
just those trigrams are built over the corpus and intersected by document, so that an expensive
expression runs only on documents that can match it.  A rule whose expression demands no trigram,
such as a long run of hexadecimal digits, scans every text.

Everything here is built from Spark's own column functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Alternatives of a query are expanded up to this number; beyond it a part demands nothing.
MAX_ALTERNATIVES = 64


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret.

    Matches of ``pattern`` are taken from left to right without overlap; those whose group
    ``value_group`` has fewer than ``min_length`` characters are dropped.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

#: A key up to its END line; without one, its header lines and all lines of base64 that follow.  Line
#: feeds may be written as \\n.  Repetitions never give back, so long texts cost neither time nor stack.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
    r"|(?:\s*+(?:Proc-Type|DEK-Info):[^\r\n]*+)*+"
    r"(?:(?:(?:\s|\\[nr])*+[A-Za-z0-9+/]{16,}+={0,2}+)++(?:(?:\s|\\[nr])++[A-Za-z0-9+/]{1,15}+(?:={1,2}+|(?=\s*+$|\x20*+[\r\n]|\\[nr])))?+)?+)"
)

RULES = (
    *BASE_RULES,
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("personal_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)

# A query is a conjunction of clauses; a clause is a set of alternatives, each a set of trigrams
# that must all occur.
Query = list[frozenset[frozenset[str]]]


def _grams(word: str) -> frozenset[str]:
    return frozenset(word[i : i + 3] for i in range(len(word) - 2))


def _clause(words: set[str]) -> Query:
    """What the occurrence of any one of ``words`` demands; nothing if one is too short."""
    sets = {_grams(word) for word in words}
    # A set that includes another one adds nothing to "either of them".
    return [] if frozenset() in sets else [frozenset(s for s in sets if not any(other < s for other in sets))]


def _walk(nodes, run: set[str]) -> tuple[set[str], Query]:
    """Follow a parsed expression; ``run`` holds the texts that may stand just before it.

    Returns the texts that may stand at its end and the clauses met on the way.
    """
    query: Query = []
    for op, arg in nodes:
        name = str(op)
        options: set[str] | None = None
        demands: Query = []
        if name == "LITERAL":
            options = {chr(arg).lower()}
        elif name == "IN" and all(str(kind) == "LITERAL" for kind, _ in arg):
            options = {chr(code).lower() for _, code in arg}
        elif name == "SUBPATTERN":
            options, demands = _closed(arg[-1])
        elif name == "BRANCH":
            parts = [_closed(part) for part in arg[1]]
            if all(words is not None for words, _ in parts):
                options = set().union(*(words for words, _ in parts))
            elif all(clauses for _, clauses in parts):
                demands = [frozenset().union(*(clauses[0] for _, clauses in parts))]
        elif name == "MAX_REPEAT":
            least, most, inner = arg
            words, clauses = _closed(inner)
            if (least, most) == (0, 1) and words is not None:
                options = words | {""}
            elif least:
                demands = clauses if words is None else _clause(words)
        if options is not None and len(run) * len(options) <= MAX_ALTERNATIVES:
            run = {before + after for before in run for after in options}
        else:
            query += _clause(run) + demands + (_clause(options) if options else [])
            run = {""}
    return run, query


def _closed(nodes) -> tuple[set[str] | None, Query]:
    """The exact texts a part can match if there are few, else None and what it demands."""
    run, query = _walk(nodes, {""})
    exact = not query and run != {""}
    return (run, []) if exact and _is_exact(nodes) else (None, query + _clause(run))


def _is_exact(nodes) -> bool:
    for op, arg in nodes:
        name = str(op)
        if name == "SUBPATTERN" and _is_exact(arg[-1]):
            continue
        if name == "BRANCH" and all(_is_exact(part) for part in arg[1]):
            continue
        if name == "MAX_REPEAT" and tuple(arg[:2]) == (0, 1) and _is_exact(arg[2]):
            continue
        if name == "IN" and all(str(kind) == "LITERAL" for kind, _ in arg):
            continue
        if name != "LITERAL":
            return False
    return True


def trigram_query(pattern: str) -> Query:
    """The lower-case trigrams that any text matching ``pattern`` must contain.

    An empty query means that the expression demands none.
    """
    run, query = _walk(re._parser.parse(pattern), {""})
    return query + _clause(run)


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """``(trigram, doc_id)`` for each of ``trigrams`` and each document that holds it, any case."""
    lowered = docs.select("doc_id", F.lower("text").alias("lowered"))
    held = [F.when(F.contains("lowered", F.lit(gram)), F.lit(gram)) for gram in trigrams]
    return lowered.select(F.explode(F.array_compact(F.array(*held))).alias("trigram"), "doc_id")


def candidates(docs: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """``(doc_id, kinds)``: the rules whose trigram query a document's postings satisfy."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    wanted = sorted({gram for q in queries.values() for clause in q for grams in clause for gram in grams})

    def satisfied(query: Query) -> Column:
        clauses = [
            reduce(or_, (F.size(F.array_except(F.array(*map(F.lit, sorted(grams))), "held")) == 0 for grams in clause))
            for clause in query
        ]
        return reduce(and_, clauses)

    kinds = F.array_compact(F.array(*[F.when(satisfied(q), F.lit(kind)) for kind, q in queries.items()]))
    return (
        postings(docs, wanted)
        .groupBy("doc_id")
        .agg(F.collect_set("trigram").alias("held"))
        .select(F.col("doc_id").alias("candidate_id"), kinds.alias("kinds"))
        .where(F.size("kinds") > 0)
    )


def _matches(text: Column, rule: SecretRule) -> tuple[Column, Column, Column]:
    """The texts between the matches, the matches, and whether each is long enough."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.value_group))
    return F.split(text, rule.pattern, -1), found, F.transform(values, lambda v: F.length(v) >= rule.min_length)


def _spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Start, rank of the kind, end and kind of each secret, counted in code points."""
    between, found, kept = _matches(text, rule)
    gaps = F.transform(between, lambda part: F.length(part))
    steps = F.arrays_zip(
        F.slice(gaps, 1, F.size(found)).alias("gap"),
        F.transform(found, lambda match: F.length(match)).alias("width"),
        kept.alias("kept"),
    )
    nothing = F.expr("named_struct('at', 0, 'spans', CAST(array() AS array<struct<start:int,rank:int,end:int,kind:string>>))")

    def step(done: Column, now: Column) -> Column:
        start = done["at"] + now["gap"]
        end = start + now["width"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(now["kept"], F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(steps, nothing, step, lambda done: done["spans"])


def _with_candidates(docs: DataFrame, rules: tuple[SecretRule, ...]) -> tuple[DataFrame, dict[str, Column]]:
    """Rows ``(original, text, kinds)`` and for each rule the condition under which it must run."""
    indexed = tuple(rule for rule in rules if trigram_query(rule.pattern))
    texts = docs.select(F.struct("*").alias("original"), F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    if indexed:
        # The index side has no texts, so it is the one to hash; texts are neither sorted nor held.
        found = candidates(docs.select("doc_id", "text"), indexed).hint("shuffle_hash")
        texts = texts.join(found, F.col("doc_id").eqNullSafe(F.col("candidate_id")), "left")
    else:
        texts = texts.withColumn("kinds", F.array().cast("array<string>"))
    names = {rule.kind for rule in indexed}
    run = {
        rule.kind: F.array_contains("kinds", rule.kind) if rule.kind in names else F.rlike("text", F.lit(rule.pattern))
        for rule in rules
    }
    return texts, run


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``(doc_id, spans)``: the secrets of each document in order of position, then of the rules.

    ``spans`` is an array of ``(start, rank, end, kind)``; positions count code points from 0 and
    ``end`` is exclusive.  A null or empty text has no spans.  Documents that share an id, or have
    none, are each scanned by themselves; repeated rows give repeated results.
    """
    texts, run = _with_candidates(docs.select("doc_id", "text"), rules)
    none = F.expr("CAST(array() AS array<struct<start:int,rank:int,end:int,kind:string>>)")
    found = [
        F.when(run[rule.kind], _spans(F.col("text"), rule, rank)).otherwise(none) for rank, rule in enumerate(rules)
    ]
    return texts.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def mask_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """The documents with every secret replaced by its kind in angle brackets.

    All columns are kept; ``n_chars``, if there is one, is brought up to date where a text changed.
    Null texts stay null.
    """
    rows, run = _with_candidates(docs, rules)
    # Private keys first: other rules match parts of them, such as the BEGIN after "secret: ".
    for rule in sorted(rules, key=lambda rule: rule.kind != "private_key"):
        between, found, kept = _matches(F.col("text"), rule)
        masked = F.zip_with(found, kept, lambda match, secret: F.when(secret, F.lit(f"<{rule.kind}>")).otherwise(match))
        pieces = F.zip_with(
            between, masked, lambda part, mask: F.concat(part, F.coalesce(mask, F.lit("")))
        )
        rows = rows.withColumn("text", F.when(run[rule.kind], F.array_join(pieces, "")).otherwise(F.col("text")))
    changed = F.col("original.text").isNotNull() & (F.col("text") != F.col("original.text"))
    columns = []
    for name in docs.columns:
        old = F.col(f"original.`{name}`")
        if name == "text":
            old = F.when(changed, F.col("text")).otherwise(old)
        elif name == "n_chars":
            old = F.when(changed, F.length("text").cast(docs.schema[name].dataType)).otherwise(old)
        columns.append(old.alias(name))
    return rows.select(*columns)
