"""Secret scans with an inverted index of trigrams.

Each rule is a regular expression.  The literals that any match must hold give
a Boolean query over three-letter sequences, such as "(api and pik ...) or (pas
and ass ...)".  One pass over the texts posts, for every trigram that some
query names, the documents that hold it; intersecting the postings leaves the
documents worth scanning with a rule.  Rules without mandatory trigrams scan
every text.  All of it is Spark SQL expressions.
"""

from __future__ import annotations

import re
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletyield.llm.common import ascii_lower, running_totals

#: kind: (pattern, group that is the secret, its least length). In order of rank where spans start together.
RULES = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
    "repo_token": (r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 0),
    "chat_token": (r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 0),
    "bearer": (r"(?i)authorization: *bearer +[A-Za-z0-9+/_.~=-]{16,}", 0, 0),
    "web_token": (r"eyJ[A-Za-z0-9_-]{8,}[.]eyJ[A-Za-z0-9_-]{8,}[.][A-Za-z0-9_-]{8,}", 0, 0),
    "url_login": (r"[a-z][a-z0-9+.-]*://[^\x00-\x20/:@]+:[^\x00-\x20/:@]+@", 0, 0),
}
BASE_KINDS = ("assign", "access", "hex")

#: Literals are followed through alternatives up to this many strings; beyond it a part of a pattern asks for nothing.
MOST_STRINGS = 64


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """What a text must hold to match ``pattern``: all of the clauses, of each any one set, of a set all trigrams.

    Trigrams are in lower case, as is the index.  An empty list means that no trigram is mandatory.
    """
    clauses: list[list[set[str]]] = []

    def close(strings: set[str]) -> set[str]:
        if all(len(s) > 2 for s in strings):
            wanted = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
            clauses.append([set(w) for w in wanted if not any(less < w for less in wanted)])
        return {""}

    def strings_of(items) -> set[str] | None:
        """The strings that ``items`` match, if they are few."""
        found = {""}
        for kind, value in items:
            if kind is op.LITERAL:
                more = {chr(value).lower()}
            elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
                more = {chr(v).lower() for _, v in value}
            elif kind is op.SUBPATTERN:
                more = strings_of(value[3])
            elif kind is op.BRANCH:
                options = [strings_of(x) for x in value[1]]
                more = None if None in options else set().union(*options)
            elif kind is op.MAX_REPEAT and value[1] == 1:
                more = strings_of(value[2])
                more = more and more | {""} if value[0] == 0 else more
            else:
                more = None
            if more is None or len(found) * len(more) > MOST_STRINGS:
                return None
            found = {a + b for a in found for b in more}
        return found

    run = {""}
    for item in _parser.parse(pattern):
        more = strings_of([item])
        if more is None or len(run) * len(more) > MOST_STRINGS:
            run = close(run)
        else:
            run = {a + b for a in run for b in more}
    close(run)
    return clauses


def trigram_postings(docs: DataFrame, trigrams: set[str]) -> DataFrame:
    """(trigram, doc_id) for each of ``trigrams`` in each text of ``docs``, found in one pass over the text."""
    by_first: dict[str, list[str]] = {}
    for t in sorted(trigrams):
        by_first.setdefault(t[0], []).append(re.escape(t[1:]))
    pattern = "(?=((?:" + "|".join(f"{re.escape(a)}(?:{'|'.join(rest)})" for a, rest in by_first.items()) + ")))"
    found = F.array_distinct(F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(pattern), 1))
    return docs.select("doc_id", F.explode(found).alias("trigram"))


def candidates(postings: DataFrame, queries: dict[str, list[list[set[str]]]]) -> DataFrame:
    """(doc_id, rules) for the documents that hold what some rule's query asks for."""
    held = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))  # at most the queries' trigrams

    def holds(clauses: list[list[set[str]]]) -> Column:
        out = F.lit(True)
        for clause in clauses:
            any_of = F.lit(False)
            for wanted in clause:
                names = F.array(*map(F.lit, sorted(wanted)))
                any_of = any_of | (F.size(F.array_intersect(names, "held")) == len(wanted))
            out = out & any_of
        return out

    rules = F.array_compact(F.array(*[F.when(holds(clauses), F.lit(kind)) for kind, clauses in queries.items()]))
    return held.select("doc_id", rules.alias("rules")).where(F.size("rules") > 0)


def _spans(rank: int, kind: str, hits: Column, secrets: Column, gaps: Column, least: int) -> Column:
    """Spans of ``hits``, which stand between ``gaps`` in the text, whose secret has the ``least`` length."""
    sizes = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda gap, hit: (F.char_length(gap) + F.char_length(hit)).cast("long"))
    steps = F.arrays_zip(running_totals(sizes).alias("end"), hits.alias("hit"), secrets.alias("secret"))
    found = F.transform(
        F.filter(steps, lambda s: F.char_length(s["secret"]) >= least),
        lambda s: F.struct(
            (s["end"] - F.char_length(s["hit"])).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")
        ),
    )
    none = F.array().cast("array<struct<start:long,rank:int,kind:string,end:long>>")
    return F.when(F.size(hits) > 0, found).otherwise(none)


def find_secrets(docs: DataFrame, rules: dict[str, tuple[str, int, int]] = RULES) -> DataFrame:
    """One row for each document of ``docs`` (doc_id, text; other columns are ignored) with the secrets in its text.

    Returns doc_id and spans: an array of (start, rank, kind, end) in code points, end exclusive, sorted by start and
    then by rank in ``rules``.  Matches of a rule are leftmost and don't overlap; those whose secret is too short are
    dropped.  A null text has no spans.  Documents that share an id are scanned for what any of them may hold.
    """
    queries = {kind: trigram_query(pattern) for kind, (pattern, _, _) in rules.items()}
    queries = {kind: clauses for kind, clauses in queries.items() if clauses}
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    named = {t for clauses in queries.values() for clause in clauses for wanted in clause for t in wanted}
    worth = candidates(trigram_postings(texts.where("doc_id is not null"), named), queries)
    scanned = texts.join(worth, "doc_id", "left")
    hits, parts = {}, {}
    for kind, (pattern, group, _) in rules.items():
        scan = F.col("doc_id").isNull() | F.array_contains("rules", kind) if kind in queries else F.lit(True)
        none = F.array().cast("array<string>")
        hits[f"hits_{kind}"] = F.when(scan, F.regexp_extract_all("text", F.lit(pattern), 0)).otherwise(none)
        more = F.size(f"hits_{kind}") > 0
        parts[f"gaps_{kind}"] = F.when(more, F.split("text", pattern, -1)).otherwise(none)
        parts[f"secrets_{kind}"] = F.when(more, F.regexp_extract_all("text", F.lit(pattern), group)).otherwise(none)
    found = scanned.withColumns(hits).withColumns(parts)
    spans = [
        _spans(rank, kind, F.col(f"hits_{kind}"), F.col(f"secrets_{kind}"), F.col(f"gaps_{kind}"), least)
        for rank, (kind, (_, _, least)) in enumerate(rules.items())
    ]
    return found.select("doc_id", F.array_sort(F.concat(*spans)).alias("spans"))
