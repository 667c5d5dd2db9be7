"""Credentials in texts, told from copied examples by who holds them.

A password from a manual stands in many repositories of many owners; a real one
stays with its owner.  So every candidate is counted over the whole corpus, by
the digest of its value, before anything is decided about it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from healthlens.session import written

#: What counts as a secret by its format alone: the pattern, the group that holds
#: the value, and the value's least length.  Kinds are listed in this order.
RULES = {
    "assign": (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Wider patterns, whose matches count only while few owners hold their value.
GENERATORS = {
    "setting": (r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|access|private)[_-]?key|bearer|credentials?)[\"']?\x20*[:=]\x20*[\"']?([^\s\"'<>{}]{8,})", 1, 8),
    "login": (r"://[^\s:/@]{1,64}:([^\s:/@]{6,})@", 1, 6),
    "issued": (r"(?<![A-Za-z0-9_-])(?:gh[pousr]_|glpat-|xox[abprs]-|sk-|AIza|eyJ)[A-Za-z0-9_.-]{16,}", 0, 20),
    "mixed": (r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{24,}={0,2}", 0, 24),
}
KINDS = [*RULES, *GENERATORS]
FOUND = "array<struct<start:int,kind:int,end:int,proved:boolean,value:binary>>"
#: Values in more repositories and with more owners than these are copied examples.
MOST_REPOSITORIES = 5
MOST_OWNERS = 3


def _looks_random(value: str) -> bool:
    """Whether a value has digits among letters of both cases, and many different signs."""
    kinds = [any(map(test, value)) for test in (str.isdigit, str.islower, str.isupper)]
    return all(kinds) and len(set(value)) >= 12


def candidates(text: str) -> list[dict]:
    """All matches of the rules, and those of the generators that no rule's match
    covers.  Positions count code points; `end` is exclusive."""
    found = []
    for number, (kind, (pattern, group, shortest)) in enumerate((RULES | GENERATORS).items()):
        proved = kind in RULES
        for m in _PATTERNS[kind].finditer(text):
            if len(m[group]) < shortest or kind == "mixed" and not _looks_random(m[group]):
                continue
            if not proved and any(f["start"] <= m.start() and m.end() <= f["end"] for f in found):
                continue
            value = hashlib.blake2b(m[group].encode("utf-8", "replace"), digest_size=16).digest()
            found.append({"start": m.start(), "kind": number, "end": m.end(), "proved": proved, "value": value})
    return sorted(found, key=lambda f: (f["start"], f["kind"]))


_PATTERNS = {kind: re.compile(pattern, re.ASCII) for kind, (pattern, _, _) in (RULES | GENERATORS).items()}


def secret_candidates(text: Column) -> Column:
    """`candidates` of each whole text; a null text has none."""

    @arrow_udf(FOUND)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("proved", pa.bool_()), ("value", pa.binary())]))
        for column in batches:
            yield pa.array([candidates(t.as_py() or "") for t in column], kind)

    return found(text)


def find_secrets(
    docs: DataFrame, id_col: str, repository: Column, owner: Column, text_col: str = "text",
    most_repositories: int = MOST_REPOSITORIES, most_owners: int = MOST_OWNERS,
) -> DataFrame:
    """One row per document: its id and `secrets`, an array of (start, kind, end,
    proved, copied) in order, where `kind` is an index of KINDS.

    `copied` marks values that more than `most_repositories` repositories and more
    than `most_owners` owners hold.  Matches of the rules are `proved` and always
    listed; others only if they are not copied.  A null owner or repository is one of its
    own, a repository belongs to one owner, and a null or empty text has no
    secrets.  Rows that repeat, or whose id is null, keep rows of their own.
    """
    found = written(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), repository.alias("repository"),
            owner.alias("owner"), secret_candidates(F.col(text_col)).alias("found"),
        ),
        "secrets",
    )
    spans = found.where(F.size("found") > 0).select("row", "repository", "owner", F.explode("found").alias("s"))
    # One row per owner first, so that a value found everywhere meets in no single task.
    by_owner = spans.select("s.value", "owner", "repository").distinct().groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    held = by_owner.groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    copied = held.where((F.col("repositories") > most_repositories) & (F.col("owners") > most_owners))
    copied = written(copied.select("value", F.lit(True).alias("copied")), "copied-secrets")
    judged = spans.select("row", "s.*").join(copied, "value", "left").withColumn("copied", F.coalesce("copied", F.lit(False)))
    kept = judged.where("proved or not copied").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end", "proved", "copied"))).alias("secrets")
    )
    nothing = F.array().cast("array<struct<start:int,kind:int,end:int,proved:boolean,copied:boolean>>")
    return found.select("row", "id").join(kept, "row", "left").select(F.col("id").alias(id_col), F.coalesce("secrets", nothing).alias("secrets"))
