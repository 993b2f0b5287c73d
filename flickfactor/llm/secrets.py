"""Find secrets with regular expressions, through an inverted index of trigrams.

From each pattern a Boolean trigram query is derived: every match must contain
all trigrams of at least one of the query's alternatives. Postings list the
documents with each of these trigrams; only documents that satisfy a rule's
query are searched with its pattern. Rules without mandatory trigrams search
every document. All steps are DataFrame operations.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flickfactor.llm.id_filter import likely_rows
from flickfactor.plans.workspace import checkpointed


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: leftmost non-overlapping matches whose value is long enough."""

    kind: str
    pattern: str
    least: int = 1  # characters that the value must have
    value_group: int = 0


# The body of a private key: up to its END line, or without one as far as lines of base64 go. Line ends may be
# escaped and lines quoted, as in source code. Possessive repeats keep Java from recursing once for each line.
_KEY_BODY = (r"""(?:(?:\s*[A-Za-z-]++: [^\r\n]*+){0,8}+[\sA-Za-z0-9+/=\\"',;>|#*.]*+-----END [A-Z ]*PRIVATE KEY-----"""
             r"""|(?:\s*[A-Za-z-]++: [^\r\n]*+){0,8}+(?:(?:\\[nr]|[\s"',;>|#*])*+[A-Za-z0-9+/=]{40,}+)++"""
             r"""(?:(?:\r?\n|\\n)[A-Za-z0-9+/]++={0,2}+(?![^\s"'\\]|[ \t]+\S))?+)?+""")

# Patterns use syntax that Java and Python read alike; (?i) covers the letters A-Z only.
RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]+", 24),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----" + _KEY_BODY),
    SecretRule("repository_token", r"gh[opsu]_[A-Za-z0-9]+", 40),
)
MAX_STRINGS = 64


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams (ASCII lower case), one of which every match contains; empty if none is mandatory."""
    def strings(items) -> list[set[str] | None]:
        """The exact strings of each item in sequence, None where they are unbounded."""
        out: list[set[str] | None] = []
        for kind, value in items:
            if kind is op.LITERAL:
                out.append({chr(value).lower()})
            elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
                out.append({chr(v).lower() for _, v in value})
            elif kind is op.SUBPATTERN:
                out += strings(value[3])
            elif kind is op.BRANCH:
                arms = [joined(strings(arm)) for arm in value[1]]
                out.append(None if None in arms else set().union(*arms))
            elif kind is op.MAX_REPEAT and value[1] == 1 and (once := joined(strings(value[2]))) is not None:
                out.append(once | {""})
            else:
                out.append(None)
        return out

    def joined(parts: list[set[str] | None]) -> set[str] | None:
        whole = {""}
        for part in parts:
            if part is None or len(whole) * len(part) > MAX_STRINGS:
                return None
            whole = {a + b for a in whole for b in part}
        return whole

    best: list[frozenset[str]] = []
    run: list[set[str] | None] = []
    for part in [*strings(_parser.parse(pattern)), None]:
        if part is not None and joined([*run, part]) is not None:
            run.append(part)
            continue
        found = [frozenset(s[k:k + 3] for k in range(len(s) - 2)) for s in joined(run) or ()]
        if found and all(found) and min(map(len, found)) > min(map(len, best), default=0):
            best = found
        run = [part] if part is not None else []
    return best


def _matches(docs: DataFrame, rule: SecretRule, order: int) -> DataFrame:
    """One row per match of a rule: the characters before it since the last match, its length, and whether it counts."""
    whole = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    value = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.value_group))
    between = F.split("text", rule.pattern, -1)
    # Most texts have no value of the least length, so a cheap test goes first where the value is a single run.
    run = rule.pattern[:-1] + f"{{{rule.least},}}" if re.fullmatch(r"\[[^]]*\]\+", rule.pattern) else rule.pattern
    return (docs.where(F.col("text").rlike(run))
            .select("id", F.posexplode(F.arrays_zip(between.alias("gap"), whole.alias("match"), value.alias("value"))).alias("nth", "m"))
            .where("m.match is not null")
            .select("id", F.lit(order).alias("rule"), "nth", F.length("m.gap").alias("gap"), F.length("m.match").alias("size"),
                    (F.length("m.value") >= rule.least).alias("counts")))


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Secrets in every whole text: (id column, spans array<struct<start, rule, kind, end>>).

    Start and end count code points, the end is exclusive; spans are in order
    of start, then of the rules. Null and empty texts have none. Rows that repeat
    an id must have the same text, and each get its spans; rows without id are
    left out. Other columns are not read.
    """
    rows = docs.select(docs[id_column].alias("id"), F.coalesce(docs[text_column], F.lit("")).alias("text")).where("id is not null")
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    lower = F.lower("text")
    trigrams = sorted({t for query in queries.values() for alternative in query for t in alternative})
    found = []
    if trigrams:
        present = F.filter(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]), lambda t: t.isNotNull())
        postings = rows.select("id", lower.alias("low")).select(F.explode(present).alias("trigram"), "id")
        # Intersect the postings of each alternative, then unite the alternatives of each rule.
        has = {t: F.max(F.col("trigram") == t) for t in trigrams}
        allowed = [reduce(Column.__or__, [reduce(Column.__and__, [has[t] for t in sorted(a)]) for a in queries[r.kind]]).alias(r.kind)
                   for r in rules if queries[r.kind]]
        kinds = [r.kind for r in rules if queries[r.kind]]
        candidates = postings.groupBy("id").agg(*allowed).where(reduce(Column.__or__, [F.col(f"`{k}`") for k in kinds]))
        candidates = checkpointed(candidates)
        candidates = checkpointed(likely_rows(rows, candidates).join(candidates, "id"))
        found += [_matches(candidates.where(F.col(f"`{r.kind}`")), r, k) for k, r in enumerate(rules) if queries[r.kind]]
    found += [_matches(rows, r, k) for k, r in enumerate(rules) if not queries[r.kind]]
    # Positions are running sums over the matches of a text.
    until = Window.partitionBy("id", "rule").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("size")).over(until)
    kind = F.element_at(F.array(*[F.lit(r.kind) for r in rules]), F.col("rule") + 1)
    # Rows that are repeated have the same matches, which count once.
    spans = (reduce(DataFrame.union, found).distinct().withColumn("end", end).where("counts")
             .groupBy("id").agg(F.array_sort(F.collect_list(F.struct(
                 (F.col("end") - F.col("size")).alias("start"), "rule", kind.alias("kind"), "end"))).alias("spans")))
    return (rows.select("id").join(spans, "id", "left")
            .select(F.col("id").alias(id_column), F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans")))


def redact_secrets(docs: DataFrame, found: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   mask: str = "[secret]") -> DataFrame:
    """The documents with every span of `found` replaced by a mask; overlapping spans become one.

    All rows and columns stay. Rows that repeat an id have the same text; a null text stays null.
    """
    spans = found.where(F.size("spans") > 0).dropDuplicates([id_column])
    text = F.col(f"doc.`{text_column}`")
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
    step = lambda acc, s: F.when(s["end"] <= acc["at"], acc).otherwise(F.struct(
        F.concat(acc["done"], F.when(s["start"] >= acc["at"], F.concat(
            F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask))).otherwise("")).alias("done"),
        s["end"].alias("at")))
    clean = F.aggregate("found.spans", start, step, lambda acc: F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.length(text))))
    masked = F.when(F.col("found.spans").isNull(), text).otherwise(clean).alias(text_column)
    return (docs.alias("doc").join(spans.alias("found"), F.col(f"doc.`{id_column}`") == F.col(f"found.`{id_column}`"), "left")
            .select(*[masked if c == text_column else F.col(f"doc.`{c}`") for c in docs.columns]))
