"""Secret scanning with a ledger of contents already scanned.

Versions of files or documents are addressed by the SHA-256 of their text.
A scan looks only at pairs of content and rule version that the ledger does
not hold yet, so unchanged history, copies under other paths and repeated
runs cost no regular expression work.  Findings belong to the content and
are joined back to every path that holds it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

FINDING = "array<struct<kind:string,start:int,end:int>>"
# The ledger names each finding's rule version, so findings of replaced rules drop out.
SCANNED = "array<struct<rule:string,start:int,end:int>>"
LEDGER = f"blob string, rules array<string>, findings {SCANNED}"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches are secrets if the wanted group is long enough."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    ignore_case: bool = False

    @property
    def version(self) -> str:
        """Changes whenever the rule would match differently."""
        state = f"{self.pattern}\n{self.group}\n{self.min_chars}\n{self.ignore_case}"
        return f"{self.kind}@{hashlib.sha256(state.encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        flags = re.ASCII | (re.IGNORECASE if self.ignore_case else 0)
        for m in re.finditer(self.pattern, text, flags):
            if len(m[self.group]) >= self.min_chars:
                yield m.span()


# Credentials assigned to a telling name, cloud access keys, and long
# hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
        ignore_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# A private key runs from its BEGIN line to its END line.  Where END is missing
# it runs over header fields and base64 lines, the last of which may be short.
# Lines may be quoted, indented or joined by escaped line ends.
_GAP = r"""(?:[^\S\n]|["'>#*|,;+]|\\+[nrt])*+"""
_NEXT = rf"{_GAP}\n?{_GAP}"
_BASE64 = "[A-Za-z0-9+/]"
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:"
    r"[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,40}PRIVATE KEY-----|"
    rf"(?:{_NEXT}[A-Z][A-Za-z-]+:\x20[^\n\\]*+)*+"
    rf"(?:{_NEXT}\n?{_GAP}{_BASE64}{{20,}}+=*+(?:{_NEXT}{_BASE64}{{20,}}+=*+)*+"
    rf"(?:{_NEXT}{_BASE64}{{1,19}}+(?:=+|(?={_GAP}(?:\n|\Z))))?)?)"
)
# Formats that identify themselves: private keys, signed web tokens,
# code-hosting tokens, and passwords inside URLs.
FORMAT_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)
RULES = BASE_RULES + FORMAT_RULES


def _scanner(rules: Sequence[Rule]):
    by_version = {r.version: r for r in rules}

    @arrow_udf(SCANNED)
    def scan(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        out = []
        for text, versions in zip(texts, wanted):
            text = text.as_py()
            out.append(
                [
                    {"rule": v, "start": a, "end": b}
                    for v in versions.as_py()
                    for a, b in by_version[v].spans(text)
                ]
            )
        kind = pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(out, pa.list_(kind))

    return scan.asNondeterministic()


def scan_history(
    versions: DataFrame, ledger: str, path: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Secrets of every version, scanning only what ``ledger`` has not seen.

    ``ledger`` is a folder in storage that all executors share; it is
    created when absent and each call appends what it scanned.  Returns
    ``path``, ``blob`` (SHA-256 of the text) and ``findings`` (kind, start
    and end in code points, by start and then in the order of ``rules``),
    one row per input row.  A NULL text counts as empty; NULL and repeated
    paths keep their rows; other columns are ignored.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).coalesce(1).write.mode("append").parquet(ledger)
    wanted = F.array(*[F.lit(r.version) for r in rules])
    body = F.coalesce(F.col(text), F.lit(""))
    texts = versions.select(F.col(path).alias("path"), body.alias("text"))
    paths = texts.select("path", F.sha2(F.encode("text", "UTF-8"), 256).alias("blob"))

    known = spark.read.schema(LEDGER).parquet(ledger)
    seen = known.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
    unseen = (
        paths.groupBy("blob")
        .agg(F.min("path").alias("first_path"))
        .join(seen, "blob", "left")
        .select("first_path", "blob", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules"))
        .where(F.size("rules") > 0)
    )
    # One path stands for all copies of a content; only its text is scanned.
    fresh = (
        texts.withColumn("content", F.sha2(F.encode("text", "UTF-8"), 256))
        .join(unseen.hint("shuffle_hash"), F.col("path").eqNullSafe(F.col("first_path")) & (F.col("content") == F.col("blob")))
        .select("blob", "rules", _scanner(rules)("text", "rules").alias("findings"))
    )
    fresh.write.mode("append").parquet(ledger)

    kinds = F.array(*[F.lit(r.kind) for r in rules])
    # Sorted as (start, place of the rule, end).
    ranked = F.transform(
        F.filter("all", lambda f: F.array_contains(wanted, f["rule"])),
        lambda f: F.struct(f["start"].alias("start"), F.array_position(wanted, f["rule"]).cast("int").alias("rank"), f["end"].alias("end")),
    )
    named = F.transform(
        F.array_sort(ranked),
        lambda f: F.struct(F.element_at(kinds, f["rank"]).alias("kind"), f["start"].alias("start"), f["end"].alias("end")),
    )
    held = (
        spark.read.schema(LEDGER).parquet(ledger)
        .where(F.size("findings") > 0)
        .groupBy("blob")
        .agg(F.array_distinct(F.flatten(F.collect_list("findings"))).alias("all"))
        .select("blob", named.alias("findings"))
    )
    return paths.join(held, "blob", "left").select(
        F.col("path").alias(path), "blob", F.coalesce("findings", F.array().cast(FINDING)).alias("findings")
    )


def redact(text: str, findings: str, mark: str = "[SECRET]"):
    """Column of ``text`` with every found span replaced by ``mark``; overlapping spans give one mark."""

    @arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for t, found in zip(texts, spans):
            t, found = t.as_py(), found.as_py()
            if t and found:
                parts, at = [], 0
                for f in sorted(found, key=lambda f: (f["start"], f["end"])):
                    if f["start"] >= at:
                        parts += [t[at : f["start"]], mark]
                    at = max(at, f["end"])
                t = "".join([*parts, t[at:]])
            out.append(t)
        return pa.array(out, pa.string())

    return cut(F.col(text), F.col(findings))
