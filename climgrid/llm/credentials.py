"""Find credentials in texts, linking the parts of those that come in several.

Assignments, access identifiers and long hex strings are reported wherever
they stand.  Other parts mean little alone: a login name, a 40-character key
without a name, a service address.  They are reported only near their
complements, found by an interval join: positions are cut into stretches of
``REACH`` characters, and every part meets the nearest parts of the other
roles in its own and the neighbouring stretches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgrid.llm.texts import chunks, cut_lineage, row_identity

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "login", "key", "endpoint")
BASE_KINDS = KINDS[:3]

# What each kind is in a credential, and what a weak kind needs nearby.
ROLES = {"assign": "secret", "access": "identifier", "login": "identifier", "key": "secret",
         "endpoint": "endpoint"}
NEEDS = {"login": ("secret",), "key": ("identifier",), "endpoint": ("identifier", "secret")}

# Most characters between the starts of two parts of one credential.
REACH = 300

MASK = "[REDACTED]"

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LOGIN = re.compile(r"""\b(?:user(?:name)?|login|client_id)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""",
                    re.IGNORECASE | re.ASCII)
_KEY = re.compile(r"(?<![A-Za-z0-9+/=])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])"
                  r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
# Every hex string and nameless key holds such a run.
_LONG = re.compile(r"[A-Za-z0-9+/]{24}")
_ENDPOINT = re.compile(r"\bhttps?://[^\s\"'<>]+")


def find_parts(text: str) -> list[tuple[str, int, int]]:
    """Every part of a credential as kind, start and end (exclusive), in no order."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
        found += [("login", *m.span()) for m in _LOGIN.finditer(text)]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    if _LONG.search(text):
        found += [("hex", *m.span()) for m in _HEX.finditer(text)]
        found += [("key", *m.span()) for m in _KEY.finditer(text)]
    if "://" in text:
        found += [("endpoint", *m.span()) for m in _ENDPOINT.finditer(text)]
    return found


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, by start and then kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"], s["end"])), ",")


def _linked(parts: DataFrame) -> DataFrame:
    """The weak ``parts`` that have all their complements within reach."""
    kind_name = F.get(F.array(*map(F.lit, KINDS)), F.col("kind"))
    role = F.get(F.array(*[F.lit(ROLES.get(k)) for k in KINDS]), F.col("kind"))
    cell = F.floor(F.col("start") / REACH)
    # The first and last start of a role in a stretch stand for all of them.
    cells = (parts.where(role.isNotNull()).groupBy("key", role.alias("role"), cell.alias("cell"))
             .agg(F.min("start").alias("first"), F.max("start").alias("last")))
    weak = parts.where(kind_name.isin(*NEEDS)).distinct().select(
        "*", F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell"))
    near = ((F.abs(F.col("first") - F.col("start")) <= REACH)
            | (F.abs(F.col("last") - F.col("start")) <= REACH))
    met = (weak.join(cells, ["key", "cell"]).where(near)
           .groupBy("key", "start", "kind", "end").agg(F.collect_set("role").alias("roles")))
    complete = F.lit(False)
    for name, needed in NEEDS.items():
        every = F.lit(True)
        for r in needed:
            every &= F.array_contains("roles", r)
        complete |= (F.col("kind") == KINDS.index(name)) & every
    return met.where(complete).select("key", "start", "kind", "end")


def scan(docs: DataFrame) -> DataFrame:
    """The credential spans of every document.

    Columns ``key, doc_id, n_assign, n_access, n_hex, base_spans, spans`` and
    ``found`` (the spans as ``start, kind, end``).  Positions count code points.
    Null texts are empty.  Rows that repeat id and text get the same result each.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = {k: i for i, k in enumerate(KINDS)}
        for frame in chunks(frames):
            parts = [[{"start": a, "kind": number[k], "end": b} for k, a, b in find_parts(t)]
                     for t in frame["text"]]
            yield frame[["key", "doc_id"]].assign(parts=parts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = cut_lineage(
        docs.select(row_identity("doc_id", "text").alias("key"), "doc_id", "text").mapInPandas(
            run, f"key binary, doc_id {kind}, parts array<struct<start: int, kind: int, end: int>>"))
    single = rows.where(F.size("parts") > 1).dropDuplicates(["key"])
    added = (_linked(single.select("key", F.inline("parts"))).groupBy("key")
             .agg(F.collect_list(F.struct("start", "kind", "end")).alias("added")))
    base = F.filter("parts", lambda p: p["kind"] < len(BASE_KINDS))
    joined = rows.join(added, "key", "left").select(
        "key", "doc_id", base.alias("base"),
        F.concat(base, F.coalesce("added", F.array().cast(rows.schema["parts"].dataType)))
        .alias("found"))
    counts = [F.size(F.array_remove(F.transform("base", lambda p: F.when(p["kind"] == i, i)
                                                .otherwise(-1)), -1)).cast("long").alias(f"n_{k}")
              for i, k in enumerate(BASE_KINDS)]
    return joined.select("key", "doc_id", *counts, _listed(F.col("base")).alias("base_spans"),
                         _listed(F.col("found")).alias("spans"), "found")


def _gaps(found: pd.Series) -> pd.Series:
    """The stretches between merged spans; the last one has no end."""
    out = []
    for spans in found:
        gaps, at = [], 0
        for start, end in sorted((s["start"], s["end"]) for s in spans):
            if start >= at and (start > at or not gaps):
                gaps.append({"at": at + 1, "length": start - at})
            at = max(at, end)
        out.append([*gaps, {"at": at + 1, "length": (1 << 31) - 1 - at}])
    return pd.Series(out)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every credential replaced by a mask; other texts and columns stay."""
    gaps = F.pandas_udf(_gaps, "array<struct<at: int, length: int>>")
    spans = (scan(docs).where(F.size("found") > 0).dropDuplicates(["key"])
             .select(F.col("key").alias("masked_key"), gaps("found").alias("gaps")))
    joined = docs.select(F.struct("*").alias("row"), row_identity("doc_id", "text").alias("key")
                         ).join(spans, F.col("key") == F.col("masked_key"), "left")
    masked = F.array_join(F.transform("gaps", lambda g: F.substring(
        F.col("row.text"), g["at"], g["length"])), MASK)
    return joined.select(*[
        (F.when(F.col("gaps").isNull(), F.col("row.text")).otherwise(masked) if c == "text"
         else F.col("row")[c]).alias(c) for c in docs.columns])
