"""Find credentials in texts, and link the parts of those that come in several pieces.

Some parts give themselves away: an assignment to a name such as ``password``, an access
key id, a long hexadecimal string. Others are weak on their own: a user name, a random-looking
string, a service address. A weak part is reported only when a part that complements it (an
identifier and a secret, or a secret and an endpoint) stands in the same scope, a block of
lines without a blank one, however long the parts are or the text between them.

Each scope keeps the set of roles that its parts have. That is enough to tell whether a part
has a complement, so a document full of parts makes no pairs of parts.
Everything is built from SQL functions. Only the positions of parts are shuffled, no text.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapframe.llm.common import text_of
from lapframe.warehouse.storage import freeze

IDENTIFIER, SECRET, ENDPOINT, BREAK = "identifier", "secret", "endpoint", "break"
#: Role: the roles that complement it.
COMPLEMENTS = {IDENTIFIER: [SECRET], SECRET: [IDENTIFIER, ENDPOINT], ENDPOINT: [SECRET]}


class Kind(NamedTuple):
    """A pattern for one kind of part. A match counts if its ``group`` has ``least`` characters.

    Every text with a match has one of the ``hints`` in lower case, or a run that fits ``run``; the pattern
    is tried on such texts only.
    """

    name: str
    pattern: str
    role: str
    weak: bool
    hints: tuple[str, ...] = ()
    run: str = ""
    group: int = 0
    least: int = 1


KINDS = [
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", SECRET, False, ("passw", "secret", "token", "apikey", "api_key"), "", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]+", IDENTIFIER, False, ("akia",), "", 0, 20),
    Kind("hex", r"[0-9a-f]{24,}", SECRET, False, (), "[0-9a-f]{24}"),
    Kind("login", r"""(?i)\b(?:user(?:name|_?id)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", IDENTIFIER, True, ("user", "login", "account", "client", "access")),
    Kind("phrase", r"""(?i)\b(?:pwd|pass|passphrase|credential|private_?key)["']?\x20*[:=]\x20*["']?[^\s"']{6,}""", SECRET, True, ("pwd", "pass", "credential", "private")),
    Kind("random", r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", SECRET, True, (), "[A-Za-z0-9+/]{40}"),
    Kind("endpoint", r"""\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", ENDPOINT, True, ("://",)),
    Kind("blank", r"\n[\x20\t\r]*(?=\n)", BREAK, True),
]


def _may_have(kind: Kind) -> Column:
    """Whether the text can hold a part of the kind. Scopes matter only to texts with weak parts."""
    if kind.role == BREAK:
        return reduce(or_, (_may_have(k) for k in KINDS if k.weak and k.role != BREAK))
    if kind.run:
        return F.col("text").rlike(kind.run)
    return reduce(or_, (F.col("lower").contains(hint) for hint in kind.hints))


def _found(number: int, kind: Kind) -> Column:
    """The kind's matches, leftmost and not overlapping, and the lengths of the texts between them."""
    text = F.when(_may_have(kind), F.col("text"))
    return F.struct(
        F.lit(number).alias("kind"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match"),
        F.transform(F.split(text, kind.pattern, -1), F.length).alias("gap"),
    )


def secret_parts(documents: DataFrame) -> DataFrame:
    """All parts, weak ones and scope breaks included: ``key``, ``kind`` (number), ``start``, ``end``.

    ``documents`` has ``key`` and ``text``. Positions are in characters; ``end`` is exclusive.
    """
    lower = documents.select("key", "text", F.lower("text").alias("lower"))
    per_kind = lower.select("key", F.inline(F.array(*(_found(i, k) for i, k in enumerate(KINDS))))).filter(F.size("match") > 0)
    # Rows that repeat a document find the same parts; they count once.
    each = per_kind.distinct().select("key", "kind", F.posexplode(F.arrays_zip("match", "gap")).alias("at", "part"))
    matches = each.select(
        "key", "kind", "at", F.col("part.match").alias("match"), F.col("part.gap").alias("gap")
    ).filter("match is not null")
    so_far = Window.partitionBy("key", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    counts = F.lit(True)
    for i, kind in enumerate(KINDS):
        if kind.least > 1:
            part = F.regexp_extract("match", kind.pattern, kind.group)
            counts = counts & ((F.col("kind") != i) | (F.length(part) >= kind.least))
    placed = matches.select("key", "kind", (end - F.length("match")).alias("start"), end.alias("end"), counts.alias("counts"))
    return placed.filter("counts").drop("counts")


def link_weak_parts(parts: DataFrame) -> DataFrame:
    """The weak parts that have a complement in their scope."""
    by_kind = lambda values: F.get(F.array(*(F.lit(v) for v in values)), F.col("kind"))
    earlier = Window.partitionBy("key").orderBy("start", F.desc("kind"))
    scoped = parts.select(
        "*",
        by_kind([k.role for k in KINDS]).alias("role"),
        by_kind([k.weak for k in KINDS]).alias("weak"),
        F.sum((F.col("kind") == len(KINDS) - 1).cast("int")).over(earlier).alias("scope"),
    ).filter(F.col("role") != BREAK)
    complements = F.create_map(*(x for r, c in COMPLEMENTS.items() for x in (F.lit(r), F.array(*map(F.lit, c)))))
    present = F.collect_set("role").over(Window.partitionBy("key", "scope"))
    linked = F.arrays_overlap(complements[F.col("role")], present)
    return scoped.withColumn("linked", linked).filter("weak and linked").select("key", "kind", "start", "end")


def scan_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with ``spans``: an array of (start, kind, end, name), ordered, possibly empty.

    ``kind`` is the place in ``KINDS``. A NULL text is read as empty and has no spans. Rows with
    equal id (NULL included) and text each get the same spans.
    """
    keyed = documents.select(F.col(id_column).alias("id"), text_of(text_column).alias("text")).select(
        "id", "text", F.struct("id", F.xxhash64("text").alias("hash")).alias("key")
    )
    parts = freeze(secret_parts(keyed.select("key", "text")))  # the texts are searched once
    strong = parts.filter(F.col("kind").isin([i for i, k in enumerate(KINDS) if not k.weak]))
    names = F.array(*(F.lit(k.name) for k in KINDS))
    span = F.struct("start", "kind", "end", F.get(names, F.col("kind")).alias("name"))
    spans = strong.unionByName(link_weak_parts(parts)).groupBy("key").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,name:string>>")
    return (
        keyed.select("id", "key")
        .join(spans, "key", "left")
        .select(F.col("id").alias(id_column), F.coalesce("spans", none).alias("spans"))
    )
